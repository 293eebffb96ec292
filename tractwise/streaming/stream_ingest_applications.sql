-- uses: landing_records
SELECT * EXCLUDE (request_market, is_loaded) FROM landing_records WHERE is_loaded
