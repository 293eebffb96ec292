-- uses: purchases
SELECT
    activity_year, census_tract, msa_md, action_taken, denial_reason_1, derived_race,
    derived_ethnicity, loan_amount, loan_purpose, loan_type, race_group, is_collateral_denial
FROM purchases
