-- uses: tract_denials
-- with: ingest_applications as applications
SELECT * FROM tract_denials
