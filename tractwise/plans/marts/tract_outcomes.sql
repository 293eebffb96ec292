-- The figures of the denial mart for every tract and market, however few its applications.
-- uses: purchases
WITH gathered AS (
    SELECT
        census_tract, msa_md, count(*) AS n,
        coalesce(list(denial_reason_1) FILTER (is_denied AND race_group = 'Minority'), [])
            AS minority,
        coalesce(list(denial_reason_1) FILTER (is_denied AND race_group <> 'Minority'), [])
            AS white,
        minority || white AS reasons
    FROM purchases
    GROUP BY census_tract, msa_md
)
SELECT
    census_tract, msa_md,
    n AS total_applications,
    len(reasons) AS total_denials,
    n - len(reasons) AS total_originated,
    len(reasons) / n AS denial_rate,
    len([r FOR r IN reasons IF r = '4']) / nullif(len(reasons), 0) AS collateral_denial_pct,
    len(minority) AS minority_denials,
    len(white) AS white_denials,
    len([r FOR r IN minority IF r = '4']) AS minority_collateral_denials,
    len([r FOR r IN white IF r = '4']) AS white_collateral_denials,
    len([r FOR r IN reasons IF r = '1']) AS dti_denials,
    len([r FOR r IN reasons IF r = '3']) AS credit_history_denials,
    len([r FOR r IN reasons IF r = '4']) AS collateral_denials,
    len([r FOR r IN reasons IF r = '2']) AS employment_denials,
    len([r FOR r IN reasons IF r = '5']) AS insufficient_cash_denials
FROM gathered
