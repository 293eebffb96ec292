-- The stored applications followed by all newly delivered ones.
-- uses: ingest_applications
SELECT * FROM applications
UNION ALL
SELECT * EXCLUDE (request_year, file_name) FROM ingest_applications
