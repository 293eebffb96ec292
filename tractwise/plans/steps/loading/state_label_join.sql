SELECT state, census_tract, target_states.state_abbr
FROM tract_survey
LEFT JOIN target_states ON state_fips = state
