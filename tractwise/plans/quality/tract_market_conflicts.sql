-- uses: tract_outcomes
SELECT
    census_tract, count(*) AS markets,
    first(msa_md ORDER BY total_applications DESC, msa_md) AS main_market,
    sum(total_applications)::BIGINT AS applications,
    applications - max(total_applications) AS stray_applications,
    count(*) FILTER (total_applications >= 10) AS mart_rows
FROM tract_outcomes
WHERE census_tract IS NOT NULL
GROUP BY census_tract
HAVING markets > 1
