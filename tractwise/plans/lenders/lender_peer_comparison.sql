-- uses: purchases, typed_tracts
WITH lenders AS (
    SELECT msa_md, lei, count(*) AS n, count(*) FILTER (minority_pct > 0.5) AS in_minority_tracts
    FROM purchases
    JOIN typed_tracts USING (census_tract)
    WHERE lei IS NOT NULL
    GROUP BY ALL
)
SELECT
    own.msa_md, own.lei, own.n AS applications,
    own.in_minority_tracts / own.n AS minority_tract_share,
    count(peer.lei) AS peer_count, coalesce(sum(peer.n), 0)::BIGINT AS peer_applications,
    sum(peer.in_minority_tracts) / sum(peer.n) AS peer_minority_tract_share
FROM lenders AS own
LEFT JOIN lenders AS peer
    ON peer.msa_md = own.msa_md AND peer.lei <> own.lei AND peer.n BETWEEN own.n / 2 AND own.n * 2
GROUP BY ALL
