-- The score mart as it would be with the newer survey edition merged in.
-- uses: opportunity_score
-- with: survey_upsert as tract_survey
SELECT * FROM opportunity_score
