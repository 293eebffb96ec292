-- uses: tract_outcomes
SELECT
    census_tract, msa_md, dti_denials, employment_denials, credit_history_denials,
    collateral_denials, insufficient_cash_denials
FROM tract_outcomes
