-- uses: purchases
SELECT
    census_tract, msa_md, activity_year, applications, denials, denial_rate,
    max(applications) OVER year_before AS previous_applications,
    max(denial_rate) OVER year_before AS previous_denial_rate,
    ['down', 'flat', 'up'][sign(denial_rate - previous_denial_rate) + 2] AS direction
FROM (
    SELECT
        census_tract, msa_md, activity_year, count(*) AS applications,
        count(*) FILTER (is_denied) AS denials, denials / count(*) AS denial_rate
    FROM purchases
    WHERE census_tract IS NOT NULL AND activity_year IS NOT NULL
    GROUP BY census_tract, msa_md, activity_year
    HAVING count(*) >= 10
)
WINDOW year_before AS (
    PARTITION BY census_tract, msa_md ORDER BY activity_year
    RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING
)
