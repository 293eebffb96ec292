-- uses: named_demographics
SELECT * FROM named_demographics WHERE total_population > 0
