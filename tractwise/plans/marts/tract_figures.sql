-- The denial mart's rows for populated tracts, with the tract's profile.
-- uses: tract_denials, staged_demographics
SELECT
    tract_denials.* EXCLUDE (total_denials, total_originated),
    total_population, median_household_income, median_home_value, minority_pct, state_abbr,
    tract_name
FROM tract_denials
JOIN staged_demographics USING (census_tract)
