-- uses: ingest_applications
SELECT * EXCLUDE (request_year, file_name), request_year FROM ingest_applications
