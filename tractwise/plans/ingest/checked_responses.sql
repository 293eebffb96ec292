-- Every survey response, with its verdict, its rows and whether it is the one to load.
WITH judged AS (
    SELECT
        response_id, file_name, fetched_at, state_abbr, body,
        CASE
            WHEN http_status >= 400 THEN 'http_error'
            WHEN coalesce(body, '') = '' THEN 'no_body'
            WHEN NOT json_valid(body) THEN 'unparsable'
            WHEN list_distinct(json_type(body, '$[*]')) = ['ARRAY'] THEN 'good'
            ELSE 'unparsable'
        END AS verdict
    FROM survey_responses
    LEFT JOIN target_states ON request_state = state_fips
)
SELECT
    * EXCLUDE (body, is_wanted),
    from_json(CASE WHEN verdict = 'good' THEN body END, '[["VARCHAR"]]') AS grid,
    is_wanted AND row_number() OVER (
        PARTITION BY file_name ORDER BY is_wanted DESC, fetched_at DESC, response_id DESC
    ) = 1 AS is_loaded
FROM (SELECT *, verdict = 'good' AND state_abbr IS NOT NULL AS is_wanted FROM judged)
