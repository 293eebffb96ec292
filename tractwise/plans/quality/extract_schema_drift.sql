-- uses: landing_lines
WITH named AS (
    SELECT
        request_year, extract_id, column_name, list_position(header, column_name) AS position,
        cells[position] NOT IN ('NA', '') AS is_filled
    FROM (SELECT *, unnest(list_distinct(header)) AS column_name FROM landing_lines)
    WHERE is_loaded AND is_record
),
expected AS (
    SELECT
        request_year, count(DISTINCT extract_id) AS files,
        unnest((SELECT list(DISTINCT column_name) FROM named)) AS column_name
    FROM named
    GROUP BY request_year
)
SELECT
    request_year, column_name,
    count(DISTINCT extract_id) AS files_with, files - files_with AS files_without,
    min(position)::INT AS min_position, max(position)::INT AS max_position,
    count(*) FILTER (is_filled) AS filled_cells
FROM expected
LEFT JOIN named USING (request_year, column_name)
GROUP BY request_year, column_name, files
