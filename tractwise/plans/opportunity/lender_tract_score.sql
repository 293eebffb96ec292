-- uses: scored_rows
-- with: lender_books as rows_to_score
SELECT * EXCLUDE (denial_rate, collateral_denial_pct, minority_pct) FROM scored_rows
