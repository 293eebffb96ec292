-- uses: purchases, metros
WITH groups AS (
    SELECT
        short_name,
        CASE
            WHEN derived_ethnicity = 'Hispanic or Latino' THEN 'Hispanic'
            WHEN race_group = 'White Non-Hispanic' THEN race_group
            WHEN derived_race = 'Black or African American' THEN 'Black'
            WHEN derived_race = 'Asian' THEN 'Asian'
            WHEN derived_race IS NULL OR derived_race = 'Race Not Available'
                OR derived_ethnicity IS NULL OR derived_ethnicity = 'Ethnicity Not Available'
                THEN 'Unreported'
            ELSE 'Other'
        END AS applicant_group,
        count(*) AS applications, count(*) FILTER (is_denied) AS denials,
        avg(is_denied::INT) AS denial_rate,
        count(*) FILTER (is_collateral_denial) AS collateral_denials
    FROM purchases
    JOIN metros USING (msa_md)
    GROUP BY ALL
)
SELECT g.*, g.denial_rate / nullif(white.denial_rate, 0) AS rate_ratio
FROM groups AS g
LEFT JOIN groups AS white
    ON white.short_name = g.short_name AND white.applicant_group = 'White Non-Hispanic'
