-- uses: named_demographics
SELECT * FROM named_demographics
