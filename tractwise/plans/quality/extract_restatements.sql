-- uses: checked_landings, landing_records
WITH pairs AS (
    SELECT
        extract_id, file_name,
        lag(extract_id) OVER (PARTITION BY file_name ORDER BY landed_at, extract_id)
            AS previous_extract_id
    FROM checked_landings
    WHERE header_ok
    QUALIFY previous_extract_id IS NOT NULL
),
copies AS (
    SELECT
        extract_id AS id,
        to_json([
            *COLUMNS(* EXCLUDE (extract_id, request_market, is_loaded, request_year, file_name))
        ]) AS record,
        count(*) AS n
    FROM landing_records
    GROUP BY ALL
),
sizes AS (
    SELECT
        *,
        (SELECT coalesce(sum(n), 0) FROM copies WHERE id = extract_id)::BIGINT AS newer,
        (SELECT coalesce(sum(n), 0) FROM copies WHERE id = previous_extract_id)::BIGINT AS older,
        (
            SELECT coalesce(sum(least(a.n, b.n)), 0)
            FROM copies AS a JOIN copies AS b USING (record)
            WHERE a.id = extract_id AND b.id = previous_extract_id
        )::BIGINT AS kept_records
    FROM pairs
)
SELECT
    extract_id, file_name, previous_extract_id, kept_records,
    newer - kept_records AS added_records, older - kept_records AS removed_records
FROM sizes
