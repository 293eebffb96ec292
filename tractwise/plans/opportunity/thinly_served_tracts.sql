-- uses: purchases, staged_demographics
SELECT
    *, 1000 * originations / total_population AS loans_per_thousand,
    1000 * sum(originations) OVER county / sum(total_population) OVER county
        AS county_loans_per_thousand
FROM (
    SELECT
        census_tract, census_tract[:5] AS county_code, total_population, minority_pct,
        count(action_taken) AS applications, count(*) FILTER (action_taken = 1) AS originations
    FROM staged_demographics
    LEFT JOIN purchases USING (census_tract)
    GROUP BY ALL
)
WINDOW county AS (PARTITION BY county_code)
QUALIFY 2 * originations * sum(total_population) OVER county
    < total_population * sum(originations) OVER county
