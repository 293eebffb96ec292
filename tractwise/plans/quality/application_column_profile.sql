SELECT
    year_text AS activity_year, column_name, count(*) AS row_count,
    count(*) FILTER (cell IS NULL) AS null_count,
    count(*) FILTER (cell = 'Exempt') AS exempt_count,
    count(*) FILTER (
        regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(TRY_CAST(cell AS DOUBLE))
    ) AS numeric_count,
    count(DISTINCT cell) AS distinct_count,
    max(length(cell))::INT AS max_length
FROM (SELECT activity_year AS year_text, * FROM applications)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (year_text))))
GROUP BY year_text, column_name
