-- uses: tract_figures
SELECT
    census_tract, msa_md, total_applications,
    percent_rank() OVER (ORDER BY log_volume) AS volume_rank, log_volume
FROM (SELECT *, ln(total_applications + 1) AS log_volume FROM tract_figures)
