-- uses: ingest_applications
SELECT * EXCLUDE (file_name) FROM ingest_applications
