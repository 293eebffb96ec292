SELECT
    activity_year, derived_msa_md,
    sum(copies)::BIGINT AS row_count,
    count(*) AS distinct_rows,
    sum(if(copies > 1, copies, 0))::BIGINT AS repeated_rows,
    row_count >= 10 AND repeated_rows > row_count / 2 AS is_suspect,
    if(is_suspect, sum((copies + 1) // 2), row_count)::BIGINT AS rows_after_repair
FROM (SELECT *, count(*) AS copies FROM applications GROUP BY ALL)
GROUP BY activity_year, derived_msa_md
