-- uses: purchases
WITH buyers AS (
    SELECT
        *,
        [
            census_tract, msa_md::VARCHAR, activity_year::VARCHAR, derived_race, derived_ethnicity,
            raw.derived_sex, raw.applicant_age
        ] AS traits,
        coalesce(
            list_count(traits) = 7 AND lei IS NOT NULL AND income > 0 AND property_value > 0, false
        ) AS is_linkable
    FROM purchases
),
refused AS (
    SELECT
        *,
        is_linkable AND EXISTS (
            FROM buyers AS loan
            WHERE loan.is_linkable AND NOT loan.is_denied AND loan.traits = denial.traits
                AND loan.lei <> denial.lei AND abs(loan.income - denial.income) <= 5
                AND abs(loan.property_value - denial.property_value) <= 10000
        ) AS is_served
    FROM buyers AS denial
    WHERE is_denied AND census_tract IS NOT NULL
)
SELECT
    census_tract, msa_md,
    count(*) AS denials,
    count(*) FILTER (is_linkable) AS linkable_denials,
    count(*) FILTER (is_served) AS served_denials,
    count(*) FILTER (is_collateral_denial) AS collateral_denials,
    count(*) FILTER (is_collateral_denial AND is_served) AS served_collateral_denials,
    coalesce(sum(loan_amount) FILTER (NOT is_served AND loan_amount > 0), 0) AS open_amount
FROM refused
GROUP BY census_tract, msa_md
