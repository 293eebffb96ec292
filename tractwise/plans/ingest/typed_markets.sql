-- The target markets whose code is an integer.
SELECT * FROM (
    SELECT
        TRY_CAST(regexp_extract(msa_md, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS msa_md,
        msa_name, short_name, state_fips, state_abbr
    FROM market_lookup
)
WHERE msa_md IS NOT NULL
