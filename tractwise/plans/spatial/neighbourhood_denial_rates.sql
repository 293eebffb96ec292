-- uses: tract_distances, tract_outcomes
SELECT
    d.census_tract, count(DISTINCT other_tract) AS tract_count,
    coalesce(sum(total_applications), 0)::BIGINT AS applications,
    coalesce(sum(total_denials), 0)::BIGINT AS denials,
    denials / nullif(applications, 0) AS denial_rate,
    sum(collateral_denials) / nullif(denials, 0) AS collateral_denial_pct
FROM tract_distances AS d
LEFT JOIN tract_outcomes AS o ON o.census_tract = other_tract
WHERE km <= 2
GROUP BY d.census_tract
