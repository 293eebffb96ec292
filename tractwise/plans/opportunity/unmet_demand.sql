-- uses: opportunity_score, purchases, metros
WITH sized AS (
    SELECT
        short_name, census_tract, msa_md, s.opportunity_score AS score,
        coalesce(sum(loan_amount) FILTER (loan_amount > 0 AND is_denied), 0) AS denied_amount,
        coalesce(sum(loan_amount) FILTER (loan_amount > 0 AND is_collateral_denial), 0)
            AS collateral_amount
    FROM opportunity_score AS s
    JOIN purchases USING (census_tract, msa_md)
    JOIN metros USING (msa_md)
    GROUP BY ALL
)
SELECT
    short_name, row_number() OVER best_first AS list_position, census_tract, msa_md, denied_amount,
    collateral_amount, sum(denied_amount) OVER best_first AS cumulative_amount,
    cumulative_amount / nullif(sum(denied_amount) OVER (PARTITION BY short_name), 0)
        AS cumulative_share
FROM sized
WINDOW best_first AS (PARTITION BY short_name ORDER BY score DESC, census_tract, msa_md)
