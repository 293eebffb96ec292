-- uses: landing_records
SELECT * EXCLUDE (request_market, is_loaded, request_year, file_name) FROM landing_records
