-- uses: tract_outcomes
SELECT census_tract, msa_md, denial_rate
FROM tract_outcomes
