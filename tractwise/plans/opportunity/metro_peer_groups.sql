-- Each tract's figures, to be compared within its metro.
-- uses: tract_figures, metros
SELECT *, short_name AS peer_group FROM tract_figures JOIN metros USING (msa_md)
