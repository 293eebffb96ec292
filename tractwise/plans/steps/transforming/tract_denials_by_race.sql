-- uses: tract_outcomes
SELECT census_tract, msa_md, minority_denials, white_denials
FROM tract_outcomes
