-- uses: yearly_opportunity_score, purchases
WITH later AS (
    SELECT
        census_tract, msa_md, activity_year - 1 AS activity_year, count(*) AS applied,
        count(*) FILTER (is_denied) AS denied, count(*) FILTER (is_collateral_denial) AS collateral
    FROM purchases
    GROUP BY ALL
),
placed AS (
    SELECT
        activity_year, coalesce(applied, 0) AS applied, coalesce(denied, 0) AS denied,
        coalesce(collateral, 0) AS collateral,
        10 * (row_number() OVER (years ORDER BY opportunity_score DESC, census_tract, msa_md) - 1)
            // count(*) OVER years + 1 AS decile,
        10 * (row_number() OVER (years ORDER BY total_applications DESC, census_tract, msa_md) - 1)
            // count(*) OVER years + 1 AS volume_decile
    FROM yearly_opportunity_score
    LEFT JOIN later USING (census_tract, msa_md, activity_year)
    WHERE activity_year IN (SELECT activity_year FROM later)
    WINDOW years AS (PARTITION BY activity_year)
)
SELECT
    activity_year, tenth::INT AS decile,
    count(*) FILTER (placed.decile = tenth) AS tract_count,
    (sum(applied) FILTER (placed.decile = tenth))::BIGINT AS next_applications,
    (sum(denied) FILTER (placed.decile = tenth))::BIGINT AS next_denials,
    (sum(collateral) FILTER (placed.decile = tenth))::BIGINT AS next_collateral_denials,
    next_denials / nullif(next_applications, 0) AS next_denial_rate,
    sum(if(placed.decile <= tenth, collateral, 0)) / nullif(sum(collateral), 0) AS captured_share,
    sum(if(volume_decile <= tenth, collateral, 0)) / nullif(sum(collateral), 0)
        AS volume_captured_share
FROM (SELECT DISTINCT activity_year, decile AS tenth FROM placed)
JOIN placed USING (activity_year)
GROUP BY activity_year, tenth
