-- uses: purchases
WITH amounts AS (
    UNPIVOT (SELECT msa_md, activity_year, loan_amount, property_value, income FROM purchases)
    ON loan_amount, property_value, income INTO NAME column_name VALUE amount
),
centred AS (
    SELECT
        *, median(amount) OVER (PARTITION BY msa_md, activity_year, column_name) AS median_value,
        abs(amount - median_value) AS distance
    FROM amounts
),
scaled AS (
    SELECT
        *,
        median(distance) OVER (PARTITION BY msa_md, activity_year, column_name) AS median_deviation
    FROM centred
)
SELECT
    msa_md, activity_year, column_name, count(*) AS value_count, median_value, median_deviation,
    count(*) FILTER (median_deviation > 0 AND distance > 10 * median_deviation) AS outlier_count
FROM scaled
GROUP BY ALL
