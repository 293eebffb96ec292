SELECT * REPLACE (
    lpad(census_tract, 11, '0') AS census_tract, nullif(state_abbr, '') AS state_abbr,
    nullif(name, '') AS name, lpad(state, 2, '0') AS state, lpad(county, 3, '0') AS county,
    lpad(tract, 6, '0') AS tract
)
FROM tract_survey
WHERE state IN (SELECT state_fips FROM target_states)
