-- uses: purchases
WITH kept AS MATERIALIZED (
    SELECT
        row_number() OVER () AS id, lei, msa_md, activity_year, loan_type, race_group, income,
        is_denied::INT AS denied
    FROM purchases
    WHERE income > 0 AND lei IS NOT NULL AND activity_year IS NOT NULL AND loan_type IS NOT NULL
),
controls AS (
    SELECT m.id, abs(m.income - w.income) AS gap, avg(w.denied) AS control_rate
    FROM kept AS m
    JOIN kept AS w USING (lei, msa_md, activity_year, loan_type)
    WHERE m.race_group = 'Minority' AND w.race_group <> 'Minority' AND gap <= 10
    GROUP BY m.id, gap
    QUALIFY gap = min(gap) OVER (PARTITION BY m.id)
)
SELECT
    lei, count(*) AS minority_applications, count(gap) AS matched_applications,
    avg(denied) FILTER (gap IS NOT NULL) AS minority_denial_rate,
    avg(control_rate) AS control_denial_rate
FROM kept
LEFT JOIN controls USING (id)
WHERE race_group = 'Minority'
GROUP BY lei
