-- uses: metros, opportunity_score
SELECT
    short_name, tract_type,
    coalesce(
        sum(COLUMNS('^(dti|employment|credit_history|collateral|insufficient_cash)_denials')), 0
    )::BIGINT
FROM (SELECT *, unnest(['Minority-Majority', 'White-Majority']) AS tract_type FROM metros) AS m
LEFT JOIN (
    SELECT
        msa_md, minority_pct, dti_denials, employment_denials, credit_history_denials,
        collateral_denials, insufficient_cash_denials
    FROM opportunity_score
) AS s ON s.msa_md = m.msa_md AND (minority_pct > 0.5) = (tract_type = 'Minority-Majority')
GROUP BY short_name, tract_type
