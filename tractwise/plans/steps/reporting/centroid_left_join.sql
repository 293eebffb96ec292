-- uses: opportunity_score, centroids
SELECT census_tract, msa_md, s.opportunity_score, lat, lon
FROM opportunity_score AS s
LEFT JOIN centroids USING (census_tract)
