-- uses: checked_responses, response_records
SELECT
    response_id, verdict, count(record_number) AS record_count,
    count(*) FILTER (surplus < 0) AS short_records, count(*) FILTER (surplus > 0) AS long_records,
    record_count - count(census_tract) AS rejected_records, r.is_loaded
FROM checked_responses AS r
LEFT JOIN response_records USING (response_id)
GROUP BY response_id, verdict, r.is_loaded
