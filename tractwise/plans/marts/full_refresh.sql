-- uses: opportunity_score
-- with: ingest_applications as applications, ingest_demographics as tract_survey
SELECT * FROM opportunity_score
