-- uses: checked_landings, landing_lines
SELECT
    extract_id, file_name, header_ok,
    coalesce(records, 0) AS record_count, coalesce(ragged, 0) AS ragged_lines,
    header_ok AND NOT suffix(body, chr(10)) AS looks_cut, is_loaded
FROM checked_landings
LEFT JOIN (
    SELECT extract_id, count(*) FILTER (is_record) AS records, count(*) - 1 - records AS ragged
    FROM landing_lines
    GROUP BY extract_id
) USING (extract_id)
