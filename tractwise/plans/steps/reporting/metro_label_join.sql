-- uses: opportunity_score, metros
SELECT census_tract, msa_md, s.opportunity_score, short_name
FROM opportunity_score AS s
LEFT JOIN metros USING (msa_md)
