-- All survey rows under readable names.
SELECT
    lpad(census_tract, 11, '0') AS census_tract, state_abbr, name AS tract_name,
    b01003_001e AS total_population, b19013_001e AS median_household_income,
    b25077_001e AS median_home_value, b02001_002e AS white_alone, b02001_003e AS black_alone,
    b03003_003e AS hispanic_latino,
    (b02001_001e::HUGEINT - b02001_002e) / nullif(b02001_001e, 0) AS minority_pct
FROM tract_survey
