SELECT
    census_tract, b02001_001e, b02001_002e,
    1 - b02001_002e / nullif(b02001_001e, 0) AS minority_pct
FROM tract_survey
