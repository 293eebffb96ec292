-- uses: tract_outcomes
SELECT census_tract, msa_md, minority_collateral_denials, white_collateral_denials
FROM tract_outcomes
