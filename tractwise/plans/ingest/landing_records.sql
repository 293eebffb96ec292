-- The whole records of all good landings, with null for 'NA' and for empty cells.
-- uses: landing_cells
SELECT
    extract_id, request_market, is_loaded, request_year, file_name,
    nullif(nullif(
        COLUMNS(* EXCLUDE (extract_id, request_market, is_loaded, request_year, file_name)), 'NA'
    ), '')
FROM landing_cells
