-- uses: ingest_applications
SELECT * EXCLUDE (request_year, file_name) FROM ingest_applications WHERE request_year = 2022
