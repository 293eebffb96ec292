-- uses: purchases
SELECT
    CASE grouping(state_code, county_code, census_tract)
        WHEN 0 THEN 'tract' WHEN 1 THEN 'county' WHEN 3 THEN 'state' ELSE 'total'
    END AS grain,
    state_code, county_code, census_tract,
    count(*) AS applications, count(*) FILTER (is_denied) AS denials,
    denials / count(*) AS denial_rate,
    count(*) FILTER (is_collateral_denial) AS collateral_denials,
    count(DISTINCT lei) AS lenders,
    coalesce(sum(loan_amount) FILTER (is_denied), 0) AS denied_amount
FROM purchases
GROUP BY ROLLUP (state_code, county_code, census_tract)
HAVING count(*) > 0
