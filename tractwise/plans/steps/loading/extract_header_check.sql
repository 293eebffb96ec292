-- uses: checked_landings
SELECT extract_id, file_name, header_ok FROM checked_landings
