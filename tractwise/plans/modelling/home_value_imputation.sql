-- Two simple regressions in turn: on income, then on the part of density that income leaves.
-- uses: staged_demographics
WITH tracts AS (
    SELECT
        census_tract, state_abbr,
        CASE WHEN median_home_value > 0 THEN median_home_value END AS surveyed,
        ln(surveyed) AS y,
        ln(CASE WHEN median_household_income > 0 THEN median_household_income END) AS a,
        ln(CASE WHEN aland > 0 THEN total_population / aland END) AS b
    FROM staged_demographics
    LEFT JOIN tract_gazetteer ON geoid = census_tract
),
on_income AS (
    SELECT
        state_abbr, regr_intercept(y, a) AS y0, regr_slope(y, a) AS y1,
        regr_intercept(b, a) AS b0, regr_slope(b, a) AS b1
    FROM tracts
    WHERE y + a + b IS NOT NULL
    GROUP BY state_abbr
    HAVING count(*) >= 5 AND count(DISTINCT a) > 1 AND count(DISTINCT b) > 1
        AND regr_r2(b, a) < 1 - 1e-12
),
leftover AS (
    SELECT tracts.*, y0 + y1 * a AS from_income, b - b0 - b1 * a AS rest
    FROM tracts
    LEFT JOIN on_income USING (state_abbr)
)
SELECT
    census_tract, state_abbr,
    coalesce(surveyed, exp(from_income + rest * regr_slope(y, rest) OVER (PARTITION BY state_abbr)))
        AS home_value,
    CASE WHEN surveyed > 0 THEN 'survey' WHEN rest IS NOT NULL THEN 'model' ELSE 'none' END
        AS value_source
FROM leftover
