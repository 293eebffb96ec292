-- uses: checked_landings
SELECT extract_id, file_name, landed_at, if(body <> '', 'bad_header', 'no_body') AS fault
FROM checked_landings AS bad
WHERE NOT header_ok AND NOT EXISTS (
    SELECT 1
    FROM checked_landings AS retry
    WHERE retry.header_ok AND retry.file_name = bad.file_name
        AND retry.landed_at BETWEEN bad.landed_at AND bad.landed_at + INTERVAL 60 MINUTES
)
