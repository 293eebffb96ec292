-- uses: typed_applications
WITH verdicts AS (
    SELECT lei, unnest([
        {
            'rule_name': 'denial_without_reason',
            'broken': is_denied AND regexp_full_match(denial_reason_1, '[1-9]|1111') IS NOT TRUE
        },
        {
            'rule_name': 'reason_for_a_loan',
            'broken': action_taken = 1 AND regexp_full_match(denial_reason_1, '[1-9]')
        },
        {'rule_name': 'rate_on_a_denial', 'broken': is_denied AND interest_rate IS NOT NULL},
        {
            'rule_name': 'tract_outside_county',
            'broken': length(census_tract) = 11 AND left(census_tract, 5) <> county_code
        },
        {
            'rule_name': 'leverage_understated',
            'broken': loan_amount / nullif(property_value, 0) * 100 > loan_to_value_ratio + 25
        }
    ], recursive := true)
    FROM typed_applications
)
SELECT
    lei, count(*) AS applications, rule_name, count(*) FILTER (broken) AS violations,
    violations / applications AS violation_share
FROM verdicts
GROUP BY lei, rule_name
HAVING violations > 0
