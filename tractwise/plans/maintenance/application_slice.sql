SELECT *
FROM applications
WHERE activity_year IN ('2022', '2023') AND action_taken IN ('1', '3') AND loan_purpose = '1'
    AND derived_msa_md IN (SELECT msa_md FROM market_lookup)
    AND TRY_CAST(regexp_extract(derived_msa_md, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) IS NOT NULL
