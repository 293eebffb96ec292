-- uses: purchases
WITH kept AS (
    SELECT *, ln(income) AS x, ln(property_value) AS y
    FROM purchases
    WHERE activity_year IS NOT NULL AND income > 0 AND property_value > 0
),
lines AS (
    SELECT
        msa_md, activity_year, if(count(DISTINCT x) > 1, regr_slope(y, x), 0) AS slope,
        avg(y) - slope * avg(x) AS intercept
    FROM kept
    GROUP BY msa_md, activity_year
)
SELECT
    census_tract, msa_md, count(*) AS applications,
    count(*) FILTER (is_collateral_denial) AS collateral_denials,
    exp(avg(y - intercept - slope * x)) AS value_ratio
FROM kept
JOIN lines USING (msa_md, activity_year)
WHERE census_tract IS NOT NULL
GROUP BY census_tract, msa_md
HAVING count(*) >= 10
