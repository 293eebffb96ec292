-- uses: tract_figures
SELECT
    census_tract, msa_md, denial_rate,
    percent_rank() OVER (ORDER BY denial_rate NULLS FIRST) AS denial_rate_rank
FROM tract_figures
