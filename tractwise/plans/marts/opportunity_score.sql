-- uses: scored_rows
-- with: all_tracts_together as rows_to_score
SELECT * FROM scored_rows
