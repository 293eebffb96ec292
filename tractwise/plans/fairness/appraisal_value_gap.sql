-- uses: purchases, typed_tracts, metros
SELECT
    short_name, tract_type,
    if(is_denied, if(is_collateral_denial, 'collateral_denial', 'other_denial'), 'originated')
        AS outcome,
    count(*) AS applications,
    quantile_cont(property_value / median_home_value, 0.25) AS ratio_p25,
    quantile_cont(property_value / median_home_value, 0.50) AS ratio_p50,
    quantile_cont(property_value / median_home_value, 0.75) AS ratio_p75,
    avg((property_value / median_home_value < 1)::INT) AS below_median_share
FROM purchases
JOIN typed_tracts USING (census_tract)
JOIN metros USING (msa_md)
WHERE property_value > 0 AND median_home_value > 0
GROUP BY ALL
