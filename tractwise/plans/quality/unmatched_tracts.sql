-- uses: purchases, staged_demographics, named_demographics
SELECT
    census_tract, applications, denials,
    CASE
        WHEN cleaned IN (SELECT census_tract FROM staged_demographics) THEN 'repairable'
        WHEN cleaned IN (SELECT census_tract FROM named_demographics) THEN 'unpopulated'
        ELSE 'unknown'
    END AS cause,
    (SELECT min(census_tract) FROM staged_demographics WHERE census_tract = cleaned)
        AS repaired_tract
FROM (
    SELECT
        census_tract, count(*) AS applications, count(*) FILTER (is_denied) AS denials,
        trim(census_tract, ' ') AS trimmed, repeat('0', 11 - length(trimmed)) || trimmed AS cleaned
    FROM purchases
    ANTI JOIN staged_demographics USING (census_tract)
    WHERE census_tract IS NOT NULL
    GROUP BY census_tract
)
