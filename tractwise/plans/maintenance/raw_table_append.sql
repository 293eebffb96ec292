-- uses: ingest_applications
SELECT
    activity_year, derived_msa_md, count(*) FILTER (NOT is_new) AS rows_before,
    count(*) FILTER (is_new) AS rows_appended, count(*) AS rows_after
FROM (
    SELECT activity_year, derived_msa_md, false AS is_new FROM applications
    UNION ALL
    SELECT activity_year, derived_msa_md, true FROM ingest_applications WHERE request_year = 2023
)
GROUP BY ALL
