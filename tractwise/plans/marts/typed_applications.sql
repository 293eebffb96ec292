-- All applications with their numbers read, their classes added and their text kept in raw.
WITH parsed AS (
    SELECT
        lei, state_code, county_code, census_tract, derived_ethnicity, derived_race, loan_type,
        loan_purpose, debt_to_income_ratio, COLUMNS('^denial_reason_[1-4]$'),
        applications AS raw,
        TRY_CAST(regexp_extract(
            COLUMNS(['activity_year', 'derived_msa_md', 'action_taken']), '^ *([+-]?[0-9]+) *$', 1
        ) AS BIGINT),
        nullif(nullif(TRY_CAST(regexp_extract(
            COLUMNS([
                'loan_amount', 'loan_to_value_ratio', 'interest_rate', 'rate_spread',
                'total_loan_costs', 'property_value', 'income'
            ]),
            '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1
        ) AS DOUBLE), 'inf'::DOUBLE), '-inf'::DOUBLE)
    FROM applications
)
SELECT
    * RENAME (derived_msa_md AS msa_md),
    if(
        (derived_race, derived_ethnicity) IS NOT DISTINCT FROM ('White', 'Not Hispanic or Latino'),
        'White Non-Hispanic', 'Minority'
    ) AS race_group,
    (action_taken, denial_reason_1) IS NOT DISTINCT FROM (3, '4') AS is_collateral_denial,
    action_taken = 3 AS is_denied
FROM parsed
