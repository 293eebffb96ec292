-- uses: purchases
WITH cited AS (
    SELECT
        race_group, count(*) OVER (PARTITION BY race_group) AS group_denials,
        list_distinct([
            reason::INT
            FOR reason IN [denial_reason_1, denial_reason_2, denial_reason_3, denial_reason_4]
            IF regexp_full_match(reason, '[1-9]')
        ]) AS reasons
    FROM purchases
    WHERE is_denied
),
pairs AS (
    SELECT
        race_group, reason_a, reason_b, count(*) AS denials, denials / group_denials AS denial_share
    FROM (
        SELECT *, unnest(reasons) AS reason_b
        FROM (SELECT *, unnest(reasons) AS reason_a FROM cited)
    )
    WHERE reason_a <= reason_b
    GROUP BY race_group, reason_a, reason_b, group_denials
)
SELECT
    p.*,
    CASE WHEN p.reason_a < p.reason_b THEN p.denial_share / (a.denial_share * b.denial_share) END
        AS lift
FROM pairs AS p
JOIN pairs AS a ON (a.race_group, a.reason_a, a.reason_b) = (p.race_group, p.reason_a, p.reason_a)
JOIN pairs AS b ON (b.race_group, b.reason_a, b.reason_b) = (p.race_group, p.reason_b, p.reason_b)
