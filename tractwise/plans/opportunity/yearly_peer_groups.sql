-- Each tract's figures in each year, to be compared within that year.
-- uses: purchases, staged_demographics
SELECT
    activity_year, census_tract, msa_md, count(*) AS total_applications,
    count(*) FILTER (is_denied) / count(*) AS denial_rate,
    count(*) FILTER (is_collateral_denial) / nullif(count(*) FILTER (is_denied), 0)
        AS collateral_denial_pct,
    minority_pct, activity_year AS peer_group
FROM purchases
JOIN staged_demographics USING (census_tract)
WHERE activity_year IS NOT NULL
GROUP BY activity_year, census_tract, msa_md, minority_pct
HAVING count(*) >= 10
