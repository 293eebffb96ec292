-- The whole records of all good landings, aligned by column name but otherwise as written.
-- uses: landing_lines
SELECT
    extract_id, request_market, is_loaded, request_year, file_name,
    cells[list_position(header, 'activity_year')] AS activity_year,
    cells[list_position(header, 'lei')] AS lei,
    cells[list_position(header, 'derived_msa_md')] AS derived_msa_md,
    cells[list_position(header, 'state_code')] AS state_code,
    cells[list_position(header, 'county_code')] AS county_code,
    cells[list_position(header, 'census_tract')] AS census_tract,
    cells[list_position(header, 'derived_ethnicity')] AS derived_ethnicity,
    cells[list_position(header, 'derived_race')] AS derived_race,
    cells[list_position(header, 'derived_sex')] AS derived_sex,
    cells[list_position(header, 'action_taken')] AS action_taken,
    cells[list_position(header, 'loan_type')] AS loan_type,
    cells[list_position(header, 'loan_purpose')] AS loan_purpose,
    cells[list_position(header, 'occupancy_type')] AS occupancy_type,
    cells[list_position(header, 'loan_amount')] AS loan_amount,
    cells[list_position(header, 'loan_to_value_ratio')] AS loan_to_value_ratio,
    cells[list_position(header, 'interest_rate')] AS interest_rate,
    cells[list_position(header, 'rate_spread')] AS rate_spread,
    cells[list_position(header, 'total_loan_costs')] AS total_loan_costs,
    cells[list_position(header, 'loan_term')] AS loan_term,
    cells[list_position(header, 'property_value')] AS property_value,
    cells[list_position(header, 'income')] AS income,
    cells[list_position(header, 'debt_to_income_ratio')] AS debt_to_income_ratio,
    cells[list_position(header, 'applicant_age')] AS applicant_age,
    cells[list_position(header, 'applicant_ethnicity_2')] AS applicant_ethnicity_2,
    cells[list_position(header, 'applicant_ethnicity_5')] AS applicant_ethnicity_5,
    cells[list_position(header, 'denial_reason_1')] AS denial_reason_1,
    cells[list_position(header, 'denial_reason_2')] AS denial_reason_2,
    cells[list_position(header, 'denial_reason_3')] AS denial_reason_3,
    cells[list_position(header, 'denial_reason_4')] AS denial_reason_4,
    cells[list_position(header, 'denial_reason_other')] AS denial_reason_other
FROM landing_lines
WHERE is_record
