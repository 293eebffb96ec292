-- uses: landing_cells
SELECT * EXCLUDE (request_market, is_loaded, request_year, file_name) FROM landing_cells
