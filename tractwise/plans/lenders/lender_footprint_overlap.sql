-- uses: purchases
WITH footprints AS (
    SELECT lei, census_tract, count(*) OVER (PARTITION BY lei) AS tracts
    FROM purchases
    WHERE NOT is_denied AND lei IS NOT NULL AND census_tract IS NOT NULL
    GROUP BY lei, census_tract
),
pairs AS (
    SELECT
        a.lei, b.lei AS competitor_lei, count(*) AS shared_tracts,
        count(*) / (a.tracts + b.tracts - count(*)) AS overlap
    FROM footprints AS a
    JOIN footprints AS b ON a.census_tract = b.census_tract AND a.lei <> b.lei
    GROUP BY a.lei, b.lei, a.tracts, b.tracts
)
SELECT
    lei,
    row_number() OVER (PARTITION BY lei ORDER BY overlap DESC, competitor_lei)::INT
        AS list_position,
    competitor_lei, shared_tracts, overlap
FROM pairs
QUALIFY list_position <= 5
