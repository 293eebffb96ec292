-- uses: response_records
WITH source AS (
    SELECT * EXCLUDE (response_id, fetched_at, record_number, is_loaded, surplus), true AS is_new
    FROM response_records
    WHERE is_loaded AND census_tract IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY census_tract ORDER BY fetched_at DESC, response_id DESC, record_number DESC
    ) = 1
),
sides AS (
    SELECT *, json_array(name, *COLUMNS('^b[0-9]')) AS figures
    FROM (
        SELECT * FROM source
        UNION ALL
        SELECT * REPLACE (lpad(census_tract, 11, '0') AS census_tract), false FROM tract_survey
    )
)
SELECT
    * EXCLUDE (is_new, figures),
    CASE
        WHEN count(*) OVER same_tract = 1 THEN if(is_new, 'inserted', 'kept')
        WHEN count(DISTINCT figures) OVER same_tract = 1 THEN 'unchanged'
        ELSE 'updated'
    END AS change_type
FROM sides
WINDOW same_tract AS (PARTITION BY census_tract)
QUALIFY is_new = bool_or(is_new) OVER same_tract
