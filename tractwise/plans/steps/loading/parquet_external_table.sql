SELECT activity_year, derived_msa_md, count(*) AS row_count FROM applications GROUP BY ALL
