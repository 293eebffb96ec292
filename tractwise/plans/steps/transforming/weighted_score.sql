-- uses: opportunity_score
SELECT census_tract, msa_md, COLUMNS('_rank$'), s.opportunity_score FROM opportunity_score AS s
