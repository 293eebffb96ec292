-- The figures of each lender in each tract, all in one peer group.
-- uses: purchases, staged_demographics
SELECT
    lei, census_tract, msa_md, count(*) AS total_applications,
    count(*) FILTER (is_denied) / count(*) AS denial_rate,
    count(*) FILTER (is_collateral_denial) / nullif(count(*) FILTER (is_denied), 0)
        AS collateral_denial_pct,
    minority_pct, 'all' AS peer_group
FROM purchases
JOIN staged_demographics USING (census_tract)
WHERE lei IS NOT NULL
GROUP BY lei, census_tract, msa_md, minority_pct
