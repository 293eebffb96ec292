-- uses: typed_applications, typed_markets, tract_denials, staged_demographics
SELECT
    msa_md, fate, count(*) AS applications,
    count(*) / sum(count(*)) OVER (PARTITION BY msa_md) AS market_share
FROM (
    SELECT
        a.msa_md,
        CASE
            WHEN (a.msa_md IN (SELECT msa_md FROM typed_markets)) IS NOT TRUE
                THEN 'market_not_listed'
            WHEN (action_taken IN (1, 3)) IS NOT TRUE THEN 'not_decided'
            WHEN loan_purpose IS DISTINCT FROM '1' THEN 'not_purchase'
            WHEN total_applications IS NULL THEN 'below_minimum'
            WHEN a.census_tract IS NULL THEN 'no_tract'
            WHEN total_population IS NULL THEN 'no_demographics'
            ELSE 'scored'
        END AS fate
    FROM typed_applications AS a
    LEFT JOIN tract_denials AS d
        ON d.msa_md = a.msa_md AND d.census_tract IS NOT DISTINCT FROM a.census_tract
    LEFT JOIN staged_demographics AS t ON t.census_tract = a.census_tract
)
GROUP BY msa_md, fate
