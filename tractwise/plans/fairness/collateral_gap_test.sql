-- uses: purchases, typed_tracts, metros
SELECT
    short_name, n1 AS minority_tract_denials, n2 AS white_tract_denials,
    p1 AS minority_tract_share, p2 AS white_tract_share,
    CASE WHEN p NOT IN (0, 1) THEN (p1 - p2) / sqrt(p * (1 - p) * (1 / n1 + 1 / n2)) END AS z_score
FROM (
    SELECT
        short_name,
        count(*) FILTER (minority_pct > 0.5) AS n1, count(*) FILTER (minority_pct <= 0.5) AS n2,
        avg(is_collateral_denial::INT) FILTER (minority_pct > 0.5) AS p1,
        avg(is_collateral_denial::INT) FILTER (minority_pct <= 0.5) AS p2,
        avg(is_collateral_denial::INT) AS p
    FROM purchases
    JOIN typed_tracts USING (census_tract)
    JOIN metros USING (msa_md)
    WHERE is_denied
    GROUP BY short_name
)
