SELECT state, county, tract, state || county || tract AS census_tract FROM tract_survey
