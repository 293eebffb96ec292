-- uses: ingest_applications
WITH shares AS (
    SELECT
        column_name,
        count(*) FILTER (NOT is_new) AS stored,
        count(*) FILTER (is_new) AS delivered,
        stored / nullif((SELECT count(*) FROM applications), 0) AS stored_share,
        delivered / nullif((SELECT count(*) FROM ingest_applications), 0) AS delivered_share
    FROM (
        SELECT *, false AS is_new FROM applications
        UNION ALL BY NAME
        SELECT *, true AS is_new FROM ingest_applications
    )
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        derived_ethnicity, derived_race, derived_sex, action_taken, loan_type, loan_purpose,
        occupancy_type, debt_to_income_ratio, applicant_age, denial_reason_1
    ))
    GROUP BY column_name, cell
)
SELECT
    column_name,
    count(*) FILTER (stored = 0) AS new_values,
    count(*) FILTER (delivered = 0) AS vanished_values,
    sum(abs(delivered_share - stored_share)) / 2 AS distance
FROM shares
GROUP BY column_name
