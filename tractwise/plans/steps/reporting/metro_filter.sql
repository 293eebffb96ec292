-- uses: opportunity_score, metro_directory
SELECT * FROM opportunity_score
WHERE msa_md IN (SELECT msa_md FROM metro_directory WHERE is_default)
