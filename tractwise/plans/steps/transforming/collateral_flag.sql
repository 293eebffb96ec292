-- uses: typed_applications
SELECT action_taken, denial_reason_1, is_collateral_denial, count(*) AS applications
FROM typed_applications
GROUP BY ALL
