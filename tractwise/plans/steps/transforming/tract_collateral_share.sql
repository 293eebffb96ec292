-- uses: tract_outcomes
SELECT census_tract, msa_md, collateral_denial_pct
FROM tract_outcomes
