-- uses: tract_denials, typed_tracts, metros
SELECT
    short_name, (1 + 10 * smaller // n)::INT AS decile, count(*) AS tract_count,
    min(minority_pct) AS min_minority_pct, max(minority_pct) AS max_minority_pct,
    sum(total_applications)::BIGINT AS applications,
    sum(total_denials) / sum(total_applications) AS denial_rate,
    sum(collateral_denials) / nullif(sum(total_denials), 0) AS collateral_denial_pct
FROM (
    SELECT
        *, rank() OVER (PARTITION BY short_name ORDER BY minority_pct) - 1 AS smaller,
        count(*) OVER (PARTITION BY short_name) AS n
    FROM tract_denials
    JOIN typed_tracts USING (census_tract)
    JOIN metros USING (msa_md)
)
GROUP BY ALL
