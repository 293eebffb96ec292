-- uses: staged_demographics, typed_tracts
SELECT census_tract, d.minority_pct, tract_type
FROM staged_demographics AS d
LEFT JOIN typed_tracts USING (census_tract)
