-- uses: opportunity_score, purchases
SELECT
    census_tract, msa_md, s.opportunity_score, coalesce(sum(n), 0)::BIGINT AS loans,
    count(lei) AS lenders, sum(share * share) AS concentration,
    first(lei ORDER BY n DESC, lei) AS leading_lei, max(share) AS leading_share
FROM opportunity_score AS s
LEFT JOIN (
    SELECT
        census_tract, msa_md, lei, count(*) AS n,
        n / sum(n) OVER (PARTITION BY census_tract, msa_md) AS share
    FROM purchases
    WHERE NOT is_denied AND lei IS NOT NULL
    GROUP BY census_tract, msa_md, lei
) USING (census_tract, msa_md)
GROUP BY ALL
