-- uses: application_columns, typed_markets
SELECT * FROM application_columns SEMI JOIN typed_markets USING (msa_md)
