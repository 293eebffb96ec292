-- uses: landing_lines
SELECT extract_id, unnest(range(len(header)))::INT AS place, unnest(header) AS column_name
FROM landing_lines
WHERE line_number = 1
