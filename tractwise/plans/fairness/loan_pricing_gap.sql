-- uses: purchases, typed_tracts
SELECT
    msa_md, activity_year, tract_type, count(*) AS loans,
    count(*) FILTER (raw.interest_rate = 'Exempt') AS exempt_loans,
    sum(interest_rate * loan_amount) FILTER (loan_amount > 0)
        / sum(loan_amount) FILTER (loan_amount > 0 AND interest_rate IS NOT NULL)
        AS weighted_interest_rate,
    sum(total_loan_costs) FILTER (loan_amount > 0)
        / sum(loan_amount) FILTER (loan_amount > 0 AND total_loan_costs IS NOT NULL) AS cost_share,
    avg((rate_spread >= 1.5)::INT) AS higher_priced_share
FROM purchases
JOIN typed_tracts USING (census_tract)
WHERE NOT is_denied
GROUP BY ALL
