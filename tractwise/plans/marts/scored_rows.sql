-- Ranks and score for any rows with the four figures, compared within their peer_group.
WITH counted AS (
    SELECT
        *,
        rank() OVER (peers ORDER BY denial_rate NULLS FIRST) - 1 AS a,
        rank() OVER (peers ORDER BY collateral_denial_pct NULLS FIRST) - 1 AS b,
        rank() OVER (peers ORDER BY ln(total_applications + 1)) - 1 AS c,
        rank() OVER (peers ORDER BY minority_pct NULLS FIRST) - 1 AS d,
        greatest(count(*) OVER peers - 1, 1) AS others
    FROM rows_to_score
    WINDOW peers AS (PARTITION BY peer_group)
)
SELECT
    * EXCLUDE (a, b, c, d, others, peer_group),
    a / others AS denial_rate_rank, b / others AS collateral_rank,
    c / others AS volume_rank, d / others AS minority_rank,
    (2 * (300 * a + 300 * b + 200 * c + 200 * d) + others) // (2 * others) / 1000
        AS opportunity_score
FROM counted
