-- Decided home purchases in the target markets, with all the columns that analyses use.
-- uses: typed_applications, typed_markets
SELECT *
FROM typed_applications
SEMI JOIN typed_markets USING (msa_md)
WHERE loan_purpose = '1' AND action_taken IN (1, 3)
