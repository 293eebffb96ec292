-- uses: opportunity_score, score_after_upsert
SELECT
    census_tract, msa_md, a.opportunity_score AS old_score, b.opportunity_score AS new_score,
    a.minority_pct AS old_minority_pct, b.minority_pct AS new_minority_pct,
    (round(new_score * 1000) - round(old_score * 1000))::INT AS change_points,
    CASE
        WHEN old_score IS NULL THEN 'added'
        WHEN new_score IS NULL THEN 'removed'
        WHEN change_points = 0 THEN 'same'
        ELSE 'moved'
    END AS change_type
FROM opportunity_score AS a
FULL JOIN score_after_upsert AS b USING (census_tract, msa_md)
