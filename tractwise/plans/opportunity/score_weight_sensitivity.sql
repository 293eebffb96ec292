-- A weighting is written as a number whose four digits are its tenths.
-- uses: opportunity_score, metros
WITH weighted AS (
    SELECT
        *,
        unnest((
            SELECT list(w)
            FROM (
                SELECT [i // 1000, i // 100 % 10, i // 10 % 10, i % 10] AS w FROM range(10000) t(i)
            )
            WHERE list_min(w) > 0 AND list_sum(w) = 10
        )) AS w
    FROM (SELECT *, count(*) OVER () - 1 AS others FROM opportunity_score)
    JOIN metros USING (msa_md)
),
placed AS (
    SELECT
        *,
        rank() OVER (
            PARTITION BY short_name, w
            ORDER BY round(others * (
                w[1] * denial_rate_rank + w[2] * collateral_rank + w[3] * volume_rank
                + w[4] * minority_rank
            )) DESC
        ) AS place
    FROM weighted
)
SELECT
    short_name, census_tract, msa_md, max(place) FILTER (w = [3, 3, 2, 2]) AS base_place,
    min(place) AS best_place, max(place) AS worst_place,
    count(*) FILTER (place <= 50)::INT AS times_in_top
FROM placed
GROUP BY ALL
