-- uses: tract_outcomes
SELECT census_tract, msa_md, total_applications, total_denials, total_originated
FROM tract_outcomes
