-- uses: tract_distances, located_tracts, opportunity_score
WITH RECURSIVE high AS MATERIALIZED (
    SELECT census_tract, sum(total_applications) AS applications
    FROM opportunity_score AS s
    JOIN located_tracts USING (census_tract)
    WHERE s.opportunity_score >= 0.6
    GROUP BY census_tract
),
links AS MATERIALIZED (
    SELECT census_tract, other_tract
    FROM tract_distances
    WHERE km <= 2 AND other_tract IN (SELECT census_tract FROM high)
),
reached AS (
    SELECT census_tract AS origin, census_tract FROM high
    UNION
    SELECT origin, other_tract
    FROM reached JOIN links USING (census_tract)
    WHERE other_tract > origin
)
SELECT
    census_tract, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
    sum(applications) OVER (PARTITION BY cluster_id)::BIGINT AS cluster_applications
FROM (SELECT census_tract, min(origin) AS cluster_id FROM reached GROUP BY census_tract)
JOIN high USING (census_tract)
