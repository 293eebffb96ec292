-- uses: checked_landings, landing_lines, typed_markets
WITH usual AS (
    SELECT list(column_name) AS usual_names FROM (DESCRIBE applications)
),
first_copies AS (
    SELECT arg_min(extract_id, (landed_at, extract_id)) AS extract_id
    FROM checked_landings
    WHERE header_ok
    GROUP BY file_name
),
named AS (
    SELECT
        request_year, request_market, is_loaded,
        extract_id IN (FROM first_copies) AS is_first,
        filled[list_position(header, 'activity_year')] AS activity_year,
        filled[list_position(header, 'derived_msa_md')] AS derived_msa_md,
        filled[list_position(header, 'action_taken')] AS action_taken,
        filled[list_position(header, 'loan_purpose')] AS loan_purpose,
        list_count([
            filled[list_position(header, name)]
            FOR name IN list_distinct(header) IF NOT list_contains(usual_names, name)
        ]) AS further
    FROM (
        SELECT *, [nullif(nullif(cell, 'NA'), '') FOR cell IN cells] AS filled
        FROM landing_lines, usual
        WHERE is_record
    )
),
records AS (
    SELECT
        *,
        TRY_CAST(regexp_extract(action_taken, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS outcome,
        TRY_CAST(regexp_extract(derived_msa_md, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS market,
        is_loaded AND (activity_year, derived_msa_md)
            IS NOT DISTINCT FROM (request_year::VARCHAR, request_market) AS is_new
    FROM named
),
marked AS (
    SELECT
        *,
        loan_purpose = '1' AND outcome IN (1, 3)
            AND market IN (SELECT msa_md FROM typed_markets) AS is_staged,
        bool_or(is_new) OVER (PARTITION BY activity_year, derived_msa_md) AS replaced
    FROM records
)
SELECT
    stage, activity_year, derived_msa_md,
    count(*) AS row_count,
    sum(further)::BIGINT AS further_cells,
    count(*) FILTER (is_staged) AS staged_rows,
    count(*) FILTER (is_staged AND outcome = 3) AS staged_denials
FROM marked, (VALUES ('load'), ('append'), ('reload')) AS stages(stage)
WHERE CASE stage
    WHEN 'load' THEN is_first AND request_year <= 2022
    WHEN 'append' THEN is_first
    ELSE if(replaced, is_new, is_first)
END
GROUP BY ALL
