-- uses: tract_denials, typed_tracts, metros
WITH tracts AS (
    SELECT
        *, median_household_income::HUGEINT AS income,
        2 * sum(total_population) OVER (PARTITION BY short_name ORDER BY median_household_income)
            >= sum(total_population) OVER (PARTITION BY short_name) AS reaches_half
    FROM tract_denials
    JOIN typed_tracts USING (census_tract)
    JOIN metros USING (msa_md)
    WHERE median_household_income > 0
)
SELECT
    short_name,
    CASE
        WHEN income * 10 < middle * 5 THEN 'low'
        WHEN income * 10 < middle * 8 THEN 'moderate'
        WHEN income * 10 < middle * 12 THEN 'middle'
        ELSE 'upper'
    END AS income_band,
    tract_type, middle::BIGINT AS metro_income, count(*) AS tract_count,
    sum(total_applications)::BIGINT AS applications,
    sum(total_denials) / sum(total_applications) AS denial_rate,
    sum(collateral_denials) / nullif(sum(total_denials), 0) AS collateral_denial_pct
FROM (
    SELECT *, min(income) FILTER (reaches_half) OVER (PARTITION BY short_name) AS middle FROM tracts
)
GROUP BY ALL
