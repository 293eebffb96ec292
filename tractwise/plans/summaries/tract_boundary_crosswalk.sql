-- uses: purchases
WITH weights AS (
    SELECT
        old_tract, new_tract,
        housing_share / sum(housing_share) OVER (PARTITION BY old_tract) AS weight
    FROM tract_crosswalk
    WHERE new_tract IS NOT NULL AND isfinite(housing_share) AND housing_share > 0
),
carried AS (
    SELECT
        if(activity_year < 2023, new_tract, census_tract) AS census_tract, msa_md, activity_year,
        coalesce(weight, 1) AS weight, is_denied, is_collateral_denial
    FROM purchases
    LEFT JOIN weights ON old_tract = if(activity_year < 2023, census_tract, NULL)
    WHERE activity_year IS NOT NULL AND purchases.census_tract IS NOT NULL
),
yearly AS (
    SELECT
        census_tract, msa_md, activity_year,
        sum(weight) AS applications,
        sum(weight * is_denied::INT) AS denials,
        sum(weight * is_collateral_denial::INT) AS collateral_denials,
        denials / applications AS denial_rate
    FROM carried
    GROUP BY census_tract, msa_md, activity_year
)
SELECT
    yearly.*,
    earlier.applications AS previous_applications,
    earlier.denial_rate AS previous_denial_rate
FROM yearly
LEFT JOIN yearly AS earlier
    ON earlier.census_tract = yearly.census_tract AND earlier.msa_md = yearly.msa_md
    AND earlier.activity_year + 1 = yearly.activity_year
