-- uses: typed_applications
SELECT derived_race, derived_ethnicity, race_group, count(*) AS applications
FROM typed_applications
GROUP BY ALL
