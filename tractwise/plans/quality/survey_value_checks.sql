WITH tracts AS (
    SELECT * REPLACE (lpad(census_tract, 11, '0') AS census_tract), [*COLUMNS('^b[0-9]')] AS figures
    FROM tract_survey
)
SELECT census_tract, 'missing_value' AS rule_name FROM tracts WHERE list_count(figures) < 8
UNION ALL
SELECT census_tract, 'negative_value' FROM tracts WHERE list_min(figures) < 0
UNION ALL
SELECT census_tract, 'no_population' FROM tracts WHERE b01003_001e = 0
UNION ALL
SELECT census_tract, 'race_total_differs' FROM tracts WHERE b02001_001e <> b01003_001e
UNION ALL
SELECT census_tract, 'race_groups_exceed_total' FROM tracts
WHERE b02001_002e::HUGEINT + b02001_003e > b02001_001e
UNION ALL
SELECT census_tract, 'hispanic_exceeds_total' FROM tracts WHERE b03003_003e > b03003_001e
