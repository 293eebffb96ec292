-- uses: landing_records
WITH both_loads AS (
    SELECT activity_year, derived_msa_md, action_taken, false AS is_new FROM applications
    UNION ALL
    SELECT activity_year, derived_msa_md, action_taken, true
    FROM landing_records
    WHERE is_loaded AND activity_year = request_year::VARCHAR AND derived_msa_md = request_market
)
SELECT
    activity_year, derived_msa_md, replaced,
    count(*) FILTER (NOT is_new) AS rows_before,
    count(*) FILTER (is_new = replaced) AS rows_after,
    count(*) FILTER (is_new = replaced AND action_taken = '3') AS denials_after
FROM (
    SELECT *, bool_or(is_new) OVER (PARTITION BY activity_year, derived_msa_md) AS replaced
    FROM both_loads
)
GROUP BY ALL
