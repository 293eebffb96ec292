-- uses: scored_rows, opportunity_score
-- with: metro_peer_groups as rows_to_score
SELECT
    short_name, census_tract, msa_md, m.denial_rate_rank, m.collateral_rank, m.volume_rank,
    m.minority_rank, m.opportunity_score AS metro_score, s.opportunity_score AS global_score
FROM scored_rows AS m
JOIN opportunity_score AS s USING (census_tract, msa_md)
