SELECT nullif(COLUMNS('^[^b]'), ''), COLUMNS('^b') FROM tract_survey
