"""Table names and schemas for job inputs and outputs."""

# Application columns read by the jobs, in file order.
APPLICATION_COLUMNS = (
    "activity_year",
    "lei",
    "derived_msa_md",
    "state_code",
    "county_code",
    "census_tract",
    "derived_ethnicity",
    "derived_race",
    "derived_sex",
    "action_taken",
    "loan_type",
    "loan_purpose",
    "occupancy_type",
    "loan_amount",
    "loan_to_value_ratio",
    "interest_rate",
    "rate_spread",
    "total_loan_costs",
    "loan_term",
    "property_value",
    "income",
    "debt_to_income_ratio",
    "applicant_age",
    "applicant_ethnicity_2",
    "applicant_ethnicity_5",
    "denial_reason_1",
    "denial_reason_2",
    "denial_reason_3",
    "denial_reason_4",
    "denial_reason_other",
)
# Applications arrive by year and market, so reloads use the same partition keys.
APPLICATION_PARTITION_KEYS = ("activity_year", "derived_msa_md")

# Census variable codes for the tract-level metrics.
SURVEY_VARIABLES = (
    "b01003_001e",  # population
    "b19013_001e",  # median household income
    "b25077_001e",  # median home value
    "b02001_001e",  # people with a reported race
    "b02001_002e",  # white alone
    "b02001_003e",  # Black alone
    "b03003_001e",  # people with a reported origin
    "b03003_003e",  # Hispanic or Latino
)
SURVEY_TEXT_COLUMNS = ("census_tract", "state_abbr", "name", "state", "county", "tract")
SURVEY_COLUMNS = SURVEY_TEXT_COLUMNS + SURVEY_VARIABLES

MARKET_COLUMNS = ("msa_md", "msa_name", "short_name", "state_fips", "state_abbr")


def build_ddl(columns, data_type: str = "string") -> str:
    """Build a DDL schema string in which every column has the same type."""
    return ", ".join(f"`{name}` {data_type}" for name in columns)


INPUT_SCHEMAS = {
    "applications": build_ddl(APPLICATION_COLUMNS),
    "application_extracts": (
        "extract_id bigint, file_name string, request_year int, request_market string, "
        "landed_at timestamp, body string"
    ),
    "tract_survey": f"{build_ddl(SURVEY_TEXT_COLUMNS)}, {build_ddl(SURVEY_VARIABLES, 'bigint')}",
    "survey_responses": (
        "response_id bigint, file_name string, request_state string, fetched_at timestamp, "
        "http_status int, body string"
    ),
    "tract_gazetteer": (
        "geoid string, usps string, aland bigint, awater bigint, intptlat string, intptlong string"
    ),
    "tract_crosswalk": "link_id bigint, old_tract string, new_tract string, housing_share double",
    "market_lookup": build_ddl(MARKET_COLUMNS),
    "target_states": "state_fips string, state_abbr string",
}

# Warehouse relations shared across jobs.
RAW_APPLICATIONS = "raw_applications"
RAW_DEMOGRAPHICS = "raw_demographics"
MARKET_LOOKUP = "market_lookup_load"
STAGED_APPLICATIONS = "staged_applications"
STAGED_DEMOGRAPHICS = "staged_demographics"
TRACT_DENIALS = "tract_denials"
OPPORTUNITY_SCORE = "opportunity_score"
