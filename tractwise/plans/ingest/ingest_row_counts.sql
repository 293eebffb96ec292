-- uses: landing_lines
WITH files AS (
    SELECT request_year, file_name, count(*) FILTER (is_record) AS records
    FROM landing_lines
    WHERE is_loaded
    GROUP BY ALL
)
SELECT 'file' AS grain, request_year, file_name, 1::BIGINT AS file_count, records AS record_count
FROM files
UNION ALL
SELECT 'year', request_year, NULL, count(*), sum(records)::BIGINT FROM files GROUP BY request_year
UNION ALL
SELECT 'total', NULL, NULL, count(*), coalesce(sum(records), 0)::BIGINT FROM files
