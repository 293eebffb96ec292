-- The non-empty lines of the good landings, split into cells, each with its landing's header.
-- uses: checked_landings
WITH lines AS (
    SELECT
        extract_id, file_name, request_year, request_market, is_loaded,
        unnest(regexp_split_to_array(body, '\r?\n')) AS line,
        generate_subscripts(regexp_split_to_array(body, '\r?\n'), 1) AS line_number
    FROM checked_landings
    WHERE header_ok
),
split AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*)?,)*') THEN [
            CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
            FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] ELSE [] END AS cells
    FROM lines
    WHERE line <> ''
)
SELECT split.*, header, line_number > 1 AND len(cells) = len(header) AS is_record
FROM split
JOIN (
    SELECT extract_id, [replace(trim(cell, ' '), '-', '_') FOR cell IN cells] AS header
    FROM split
    WHERE line_number = 1
) USING (extract_id)
