-- uses: application_columns
SELECT * FROM application_columns WHERE action_taken IN (1, 3)
