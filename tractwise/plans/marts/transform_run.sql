-- uses: typed_markets, staged_applications, staged_demographics, tract_denials
-- uses: opportunity_score
SELECT
    'market_lookup_load' AS relation, 'table' AS kind, count(*) AS row_count, 5 AS column_count,
    NULL::BIGINT AS tract_count
FROM typed_markets
UNION ALL
SELECT 'staged_applications', 'view', count(*), 12, count(DISTINCT census_tract)
FROM staged_applications
UNION ALL
SELECT 'staged_demographics', 'view', count(*), 10, count(DISTINCT census_tract)
FROM staged_demographics
UNION ALL
SELECT 'tract_denials', 'table', count(*), 16, count(DISTINCT census_tract) FROM tract_denials
UNION ALL
SELECT 'opportunity_score', 'table', count(*), 25, count(DISTINCT census_tract)
FROM opportunity_score
