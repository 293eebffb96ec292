-- uses: purchases
SELECT
    lei, msa_md, denial_reason_1, count(*) AS denial_estimate,
    sum(count(*)) OVER ()::BIGINT AS total_denials
FROM purchases
WHERE is_denied AND lei IS NOT NULL AND denial_reason_1 IS NOT NULL
GROUP BY lei, msa_md, denial_reason_1
QUALIFY denial_estimate * 1000 >= total_denials
