-- uses: typed_applications, typed_markets
SELECT column_name, raw_value, count(*) AS row_count, count(*) FILTER (is_staged) AS staged_rows
FROM (
    SELECT
        unnest(['activity_year', 'derived_msa_md', 'action_taken', 'loan_amount']) AS column_name,
        unnest([raw.activity_year, raw.derived_msa_md, raw.action_taken, raw.loan_amount])
            AS raw_value,
        unnest([activity_year, msa_md, action_taken, loan_amount]) AS number,
        loan_purpose = '1' AND action_taken IN (1, 3)
            AND msa_md IN (SELECT msa_md FROM typed_markets) AS is_staged
    FROM typed_applications
)
WHERE raw_value IS NOT NULL AND number IS NULL
GROUP BY ALL
