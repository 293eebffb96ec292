-- The populated tracts whose minority share is known, with their type.
-- uses: staged_demographics
SELECT *, if(minority_pct > 0.5, 'Minority-Majority', 'White-Majority') AS tract_type
FROM staged_demographics
WHERE minority_pct IS NOT NULL
