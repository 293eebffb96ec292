-- uses: landing_records
SELECT * EXCLUDE (extract_id, is_loaded, request_year, file_name)
FROM landing_records
WHERE is_loaded
