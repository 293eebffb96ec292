-- uses: purchases, metros
WITH applicants AS (
    SELECT
        msa_md, race_group = 'Minority' AS is_minority, is_denied::INT AS denied,
        avg(is_denied::INT) FILTER (race_group <> 'Minority') OVER profile AS counterpart_rate,
        bool_or(race_group = 'Minority') OVER profile AS has_minority
    FROM purchases
    WINDOW profile AS (
        PARTITION BY
            msa_md, loan_type, debt_to_income_ratio, floor(income / 50),
            floor(loan_to_value_ratio / 10)
    )
)
SELECT
    short_name,
    count(*) FILTER (is_minority) AS minority_applications,
    count(counterpart_rate) FILTER (is_minority) AS compared_applications,
    avg(denied) FILTER (is_minority AND counterpart_rate IS NOT NULL) AS minority_denial_rate,
    avg(counterpart_rate) FILTER (is_minority) AS expected_denial_rate,
    avg(denied) FILTER (NOT is_minority AND has_minority) AS white_denial_rate,
    expected_denial_rate - white_denial_rate AS explained_gap,
    minority_denial_rate - expected_denial_rate AS unexplained_gap
FROM applicants
JOIN metros USING (msa_md)
GROUP BY short_name
