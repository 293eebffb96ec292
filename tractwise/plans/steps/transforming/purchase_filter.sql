-- uses: application_columns
SELECT * FROM application_columns WHERE loan_purpose = '1'
