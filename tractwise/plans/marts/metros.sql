-- The markets of each metro.
-- uses: typed_markets
SELECT DISTINCT short_name, msa_md FROM typed_markets
