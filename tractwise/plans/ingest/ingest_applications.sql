-- uses: landing_records
SELECT * EXCLUDE (extract_id, request_market, is_loaded) FROM landing_records WHERE is_loaded
