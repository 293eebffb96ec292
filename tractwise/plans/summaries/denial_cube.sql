-- uses: purchases
SELECT
    grouping(activity_year, msa_md, race_group, loan_type)::INT AS rolled_up,
    activity_year, msa_md, race_group, loan_type,
    count(*) AS applications, count(*) FILTER (is_denied) AS denials,
    denials / count(*) AS denial_rate,
    avg(is_collateral_denial::INT) FILTER (is_denied) AS collateral_denial_pct
FROM purchases
GROUP BY CUBE (activity_year, msa_md, race_group, loan_type)
HAVING count(*) > 0
