-- uses: typed_applications
SELECT
    activity_year, msa_md, action_taken, loan_amount,
    list_count([activity_year, msa_md, action_taken, loan_amount])
        = list_count([raw.activity_year, raw.derived_msa_md, raw.action_taken, raw.loan_amount])
        AS passes
FROM typed_applications
