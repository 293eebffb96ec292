-- uses: purchases, typed_tracts
WITH loans AS (
    SELECT *, max(activity_year) OVER () - activity_year AS age
    FROM purchases
    WHERE NOT is_denied AND lei IS NOT NULL
),
lenders AS (
    SELECT
        msa_md, tract_type,
        coalesce(list(DISTINCT lei) FILTER (age = 1), []) AS earlier,
        coalesce(list(DISTINCT lei) FILTER (age = 0), []) AS later
    FROM loans
    JOIN typed_tracts USING (census_tract)
    WHERE age <= 1
    GROUP BY msa_md, tract_type
)
SELECT
    msa_md, tract_type,
    len(list_intersect(earlier, later)) AS kept_lenders,
    len(later) - kept_lenders AS new_lenders,
    len(earlier) - kept_lenders AS lost_lenders,
    lost_lenders / nullif(len(earlier), 0) AS loss_rate
FROM lenders
