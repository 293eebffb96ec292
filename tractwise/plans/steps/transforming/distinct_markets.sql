-- uses: tract_denials
SELECT msa_md FROM tract_denials GROUP BY msa_md
