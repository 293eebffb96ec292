-- uses: tract_denials
-- with: stored_and_delivered_applications as applications
SELECT * FROM tract_denials
