-- uses: checked_landings
SELECT
    to_timestamp(floor(epoch(landed_at) / 3600) * 3600) AS window_start, request_market,
    count(*) AS landings, count(*) FILTER (NOT header_ok) AS bad_landings,
    coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes, max(landed_at) AS last_landed_at
FROM checked_landings
GROUP BY ALL
