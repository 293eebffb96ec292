-- uses: response_records
SELECT * EXCLUDE (response_id, fetched_at, record_number, is_loaded, surplus)
FROM response_records
WHERE is_loaded AND census_tract IS NOT NULL
