-- uses: tract_outcomes
SELECT * FROM tract_outcomes WHERE total_applications >= 10
