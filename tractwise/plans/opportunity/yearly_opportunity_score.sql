-- uses: scored_rows
-- with: yearly_peer_groups as rows_to_score
SELECT
    * EXCLUDE (collateral_denial_pct, minority_pct),
    max(opportunity_score) OVER (
        PARTITION BY census_tract, msa_md ORDER BY activity_year
        RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING
    ) AS previous_score
FROM scored_rows
