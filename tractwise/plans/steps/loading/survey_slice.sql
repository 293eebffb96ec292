SELECT * FROM tract_survey WHERE state IN (SELECT state_fips FROM target_states)
