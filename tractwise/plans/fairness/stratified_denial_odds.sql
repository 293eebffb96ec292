-- uses: purchases
SELECT
    lei, sum(n)::BIGINT AS applications, count(*) FILTER (a + b > 0 AND c + d > 0) AS shared_strata,
    sum(a) * sum(d) / nullif(sum(b) * sum(c), 0) AS crude_odds_ratio,
    sum(a * d / n) / nullif(sum(b * c / n), 0) AS adjusted_odds_ratio
FROM (
    SELECT
        lei, count(*) AS n,
        count(*) FILTER (race_group = 'Minority' AND is_denied) AS a,
        count(*) FILTER (race_group = 'Minority' AND NOT is_denied) AS b,
        count(*) FILTER (race_group <> 'Minority' AND is_denied) AS c,
        count(*) FILTER (race_group <> 'Minority' AND NOT is_denied) AS d
    FROM purchases
    WHERE lei IS NOT NULL
    GROUP BY lei, msa_md, loan_type, debt_to_income_ratio, floor(income / 50)
)
GROUP BY lei
