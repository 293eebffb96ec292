-- uses: tract_figures
SELECT * FROM tract_figures
