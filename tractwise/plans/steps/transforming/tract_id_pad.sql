SELECT census_tract, lpad(census_tract, 11, '0') AS padded_tract FROM tract_survey
