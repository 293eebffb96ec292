-- uses: response_records
SELECT * EXCLUDE (record_number, is_loaded, surplus)
FROM response_records
WHERE state_abbr IS NOT NULL AND census_tract IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY census_tract ORDER BY fetched_at DESC, response_id DESC, record_number DESC
) = 1
