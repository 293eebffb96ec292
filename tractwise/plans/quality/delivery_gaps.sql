-- uses: checked_landings, typed_markets
WITH files AS (
    SELECT
        request_year,
        TRY_CAST(regexp_extract(request_market, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS msa_md,
        file_name,
        last(body ORDER BY landed_at, extract_id) FILTER (header_ok) AS good_body
    FROM checked_landings
    GROUP BY ALL
)
SELECT
    request_year, msa_md, count(file_name) AS files_seen, count(good_body) AS files_good,
    count(*) FILTER (NOT suffix(good_body, chr(10))) AS files_cut,
    CASE
        WHEN files_good = 0 THEN 'absent'
        WHEN files_good < files_seen OR files_cut > 0 THEN 'incomplete'
        ELSE 'complete'
    END AS delivery_status
FROM (SELECT DISTINCT unnest([2022, 2023]) AS request_year, msa_md FROM typed_markets)
LEFT JOIN files USING (request_year, msa_md)
GROUP BY request_year, msa_md
