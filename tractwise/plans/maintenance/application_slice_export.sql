-- uses: application_slice
SELECT nullif(nullif(COLUMNS(*), 'NA'), '') FROM application_slice
