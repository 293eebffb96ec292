-- uses: tract_figures
SELECT
    census_tract, msa_md, minority_pct,
    percent_rank() OVER (ORDER BY minority_pct NULLS FIRST) AS minority_rank
FROM tract_figures
