-- uses: tract_figures
SELECT
    census_tract, msa_md, collateral_denial_pct,
    percent_rank() OVER (ORDER BY collateral_denial_pct NULLS FIRST) AS collateral_rank
FROM tract_figures
