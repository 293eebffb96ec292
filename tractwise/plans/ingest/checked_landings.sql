-- Every landing, with whether it has a header and whether it is the one to load.
SELECT
    *,
    header_ok AND row_number() OVER (
        PARTITION BY file_name ORDER BY header_ok DESC, landed_at DESC, extract_id DESC
    ) = 1 AS is_loaded
FROM (
    SELECT *, coalesce(contains(split_part(body, chr(10), 1), 'activity_year'), false) AS header_ok
    FROM application_extracts
)
