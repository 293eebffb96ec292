-- uses: checked_responses, response_records
WITH loads AS (
    SELECT * FROM (VALUES (1, 'outage'), (2, 'partial'), (3, 'complete')) AS loads(step, load_name)
),
offered AS (
    SELECT
        step, response_id, request_state, verdict,
        verdict = 'good' AND row_number() OVER (
            PARTITION BY step, file_name
            ORDER BY verdict = 'good' DESC, fetched_at DESC, response_id DESC
        ) = 1 AS counts
    FROM checked_responses
    JOIN (SELECT response_id, request_state FROM survey_responses) USING (response_id), loads
    WHERE state_abbr IS NOT NULL AND CASE load_name
        WHEN 'outage' THEN verdict <> 'good'
        WHEN 'partial' THEN request_state <> (SELECT min(state_fips) FROM target_states)
        ELSE true
    END
),
yielded AS (
    SELECT step, request_state, state, b01003_001e
    FROM offered
    JOIN response_records USING (response_id)
    WHERE counts AND census_tract IS NOT NULL
),
outcomes AS (
    SELECT *, bool_and(offered_records > 0) OVER (PARTITION BY step) AS accepted
    FROM (
        SELECT
            step, load_name, state_fips,
            (
                SELECT count(*) FROM offered
                WHERE offered.step = loads.step AND request_state = state_fips AND verdict <> 'good'
            ) AS bad_responses,
            (
                SELECT count(*) FROM yielded
                WHERE yielded.step = loads.step AND request_state = state_fips
            ) AS offered_records
        FROM loads, target_states
    )
),
editions AS (
    SELECT 0 AS edition, state AS state_fips, b01003_001e, 1 AS tracts FROM tract_survey
    UNION ALL
    SELECT step, state, b01003_001e, 1 FROM yielded
)
SELECT
    load_name, state_fips, accepted, bad_responses, offered_records,
    count(tracts) AS stored_rows,
    coalesce(sum(b01003_001e), 0)::BIGINT AS stored_population
FROM (SELECT *, max(if(accepted, step, 0)) OVER (ORDER BY step) AS edition FROM outcomes)
LEFT JOIN editions USING (edition, state_fips)
GROUP BY ALL
