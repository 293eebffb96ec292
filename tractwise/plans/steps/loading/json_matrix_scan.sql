-- uses: response_records
SELECT
    * EXCLUDE (response_id, fetched_at, record_number, is_loaded, surplus),
    fetched_at, response_id, record_number::INT AS record_number
FROM response_records
WHERE census_tract IS NOT NULL
