-- uses: tract_distances, located_tracts, tract_denials
WITH tracts AS (
    SELECT
        census_tract, msa_md, denial_rate,
        denial_rate - avg(denial_rate) OVER (PARTITION BY msa_md) AS z
    FROM tract_denials
    JOIN located_tracts USING (census_tract)
),
pairs AS (
    SELECT a.msa_md, count(*) AS pairs, sum(a.z * b.z) AS products
    FROM tracts AS a
    JOIN tract_distances AS d ON d.census_tract = a.census_tract
    JOIN tracts AS b ON b.census_tract = other_tract AND b.msa_md = a.msa_md
    WHERE km <= 2 AND a.census_tract < b.census_tract
    GROUP BY a.msa_md
)
SELECT
    msa_md, count(*) AS tract_count, coalesce(pairs, 0) AS neighbour_pairs,
    avg(denial_rate) AS mean_denial_rate,
    CASE WHEN count(DISTINCT denial_rate) > 1 THEN count(*) / pairs * products / sum(z * z) END
        AS morans_i
FROM tracts
LEFT JOIN pairs USING (msa_md)
GROUP BY msa_md, pairs, products
