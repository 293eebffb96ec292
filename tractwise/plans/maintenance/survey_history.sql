-- uses: response_records
WITH observed AS (
    SELECT *, json_array(name, *COLUMNS('^b[0-9]')) AS figures
    FROM response_records
    WHERE state_abbr IS NOT NULL AND census_tract IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY census_tract, fetched_at ORDER BY response_id DESC, record_number DESC
    ) = 1
),
starts AS (
    SELECT *
    FROM observed
    QUALIFY figures IS DISTINCT FROM
        lag(figures) OVER (PARTITION BY census_tract ORDER BY fetched_at)
)
SELECT
    census_tract, row_number() OVER in_time::INT AS version_number, name, COLUMNS('^b[0-9]'),
    fetched_at AS valid_from, lead(fetched_at) OVER in_time AS valid_to,
    valid_to IS NULL AS is_current
FROM starts
WINDOW in_time AS (PARTITION BY census_tract ORDER BY fetched_at)
