-- uses: metros, tract_denials
SELECT msa_md, short_name FROM metros ANTI JOIN tract_denials USING (msa_md)
