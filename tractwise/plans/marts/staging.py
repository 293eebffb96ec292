"""Typed, filtered staging views over the two raw tables. Neither requires a shuffle."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.errors import DataQualityError
from tractwise.functions import lending
from tractwise.functions.numbers import parse_decimal, parse_integer, ratio
from tractwise.functions.text import normalize_tract_id
from tractwise.operators.joins import broadcast_if_small

# Raw columns required by staging. Other columns pass through unchanged.
STAGING_INPUT_COLUMNS = (
    "activity_year",
    "derived_msa_md",
    "census_tract",
    "derived_ethnicity",
    "derived_race",
    "action_taken",
    "loan_type",
    "loan_purpose",
    "loan_amount",
    "denial_reason_1",
)
# Parser for each numeric column that the marts depend on.
NUMERIC_COLUMN_PARSERS = {
    "activity_year": parse_integer,
    "derived_msa_md": parse_integer,
    "action_taken": parse_integer,
    "loan_amount": parse_decimal,
}
# Additional numeric columns, used only by the analyses.
FINANCIAL_COLUMNS = (
    "loan_to_value_ratio",
    "interest_rate",
    "rate_spread",
    "total_loan_costs",
    "loan_term",
    "property_value",
    "income",
)
STAGED_APPLICATION_COLUMNS = (
    "activity_year",
    "census_tract",
    "msa_md",
    "action_taken",
    "denial_reason_1",
    "derived_race",
    "derived_ethnicity",
    "loan_amount",
    "loan_purpose",
    "loan_type",
    "race_group",
    "is_collateral_denial",
)
# Maps ACS variable codes to the column names used in staging and downstream.
DEMOGRAPHIC_COLUMN_NAMES = {
    "b01003_001e": "total_population",
    "b19013_001e": "median_household_income",
    "b25077_001e": "median_home_value",
    "b02001_002e": "white_alone",
    "b02001_003e": "black_alone",
    "b03003_003e": "hispanic_latino",
}


def cast_applications(raw: DataFrame) -> DataFrame:
    """Apply ``NUMERIC_COLUMN_PARSERS`` and add derived columns. Malformed values become null."""
    typed = raw.withColumns(
        {name: parse(name) for name, parse in NUMERIC_COLUMN_PARSERS.items()}
    )
    derived_columns = {
        "race_group": lending.race_group(),
        "is_collateral_denial": lending.is_collateral_denial(),
    }
    # The source file may already have an msa_md column, which would collide with the rename.
    return (
        typed.drop("msa_md")
        .withColumnRenamed("derived_msa_md", "msa_md")
        .withColumns(derived_columns)
    )


def cast_financial_columns(applications: DataFrame) -> DataFrame:
    """Parse ``FINANCIAL_COLUMNS`` and flag rows exempt from interest rate reporting."""
    parsed_columns = {name: parse_decimal(name) for name in FINANCIAL_COLUMNS}
    rate_exempt = F.col("interest_rate").eqNullSafe(lending.EXEMPT)
    return applications.withColumns({**parsed_columns, "is_rate_exempt": rate_exempt})


def is_decided() -> Column:
    """Return true for applications that were originated or denied."""
    return F.col("action_taken").isin(lending.ORIGINATED, lending.DENIED)


def is_purchase() -> Column:
    """Return true for home purchases. The code is compared as a string, so '01' does not match."""
    return F.col("loan_purpose") == lending.HOME_PURCHASE


def filter_target_markets(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Keep rows whose ``msa_md`` is in the lookup. Duplicate lookup keys do not duplicate rows."""
    return df.join(broadcast_if_small(lookup.select("msa_md")), "msa_md", "left_semi")


def flag_target_markets(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``is_target_market``, indicating whether each row's ``msa_md`` is in the lookup."""
    markets = lookup.select("msa_md", F.lit(True).alias("is_target_market"))
    flagged = df.join(broadcast_if_small(markets).distinct(), "msa_md", "left")
    return flagged.fillna({"is_target_market": False})


def filter_decided_purchases(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return decided home purchases in target markets, with all ``cast_applications`` columns."""
    return filter_target_markets(
        cast_applications(raw).filter(is_purchase() & is_decided()), lookup
    )


def has_malformed_number(*columns: str) -> Column:
    """Return true if any of the given raw columns is non-null but fails numeric parsing.

    Defaults to all columns in ``NUMERIC_COLUMN_PARSERS``.
    """
    parse_failures = [
        F.col(name).isNotNull() & NUMERIC_COLUMN_PARSERS[name](name).isNull()
        for name in columns or NUMERIC_COLUMN_PARSERS
    ]
    return reduce(or_, parse_failures)


def find_malformed_rows(raw: DataFrame) -> DataFrame:
    """Return raw applications with malformed numbers, adding a ``failing_columns`` array."""
    failing_columns = F.array(
        *[F.when(has_malformed_number(name), name) for name in NUMERIC_COLUMN_PARSERS]
    )
    malformed = raw.filter(has_malformed_number())
    return malformed.withColumn("failing_columns", F.array_compact(failing_columns))


def raise_if_malformed(malformed: DataFrame) -> None:
    """Raise ``DataQualityError`` with an example if ``find_malformed_rows`` returned any rows."""
    example = malformed.first()
    if example:
        column = example.failing_columns[0]
        raise DataQualityError(
            f"{column} holds {example[column]!r}, which is not a number"
        )


def stage_applications(
    raw: DataFrame, lookup: DataFrame, strict: bool = False
) -> DataFrame:
    """Select the columns that the marts use from ``filter_decided_purchases``.

    If ``strict`` is set, malformed numbers raise an error instead of becoming null.
    """
    if strict:
        raise_if_malformed(find_malformed_rows(raw))
    return filter_decided_purchases(raw, lookup).select(*STAGED_APPLICATION_COLUMNS)


def minority_share() -> Column:
    """Return the share of people with a reported race who are not white alone, from raw ACS rows.

    Unlike the applicant-level ``race_group``, this ignores Hispanic origin.
    """
    population = F.col("b02001_001e").cast("double")
    white = F.col("b02001_002e").cast("double")
    return ratio(population - white, population)


def rename_demographic_columns(raw: DataFrame) -> DataFrame:
    """Normalize tract IDs, rename and cast the ACS columns, and add the minority share."""
    return raw.select(
        normalize_tract_id("census_tract").alias("census_tract"),
        "state_abbr",
        F.col("name").alias("tract_name"),
        *[
            F.col(code).cast("bigint").alias(name)
            for code, name in DEMOGRAPHIC_COLUMN_NAMES.items()
        ],
        minority_share().alias("minority_pct"),
    )


def is_populated() -> Column:
    """Return true if the tract's population is positive, or null if it is unknown."""
    return F.col("total_population") > 0


def stage_demographics(raw: DataFrame) -> DataFrame:
    """Return staged demographics for populated tracts. Values are not range checked."""
    return rename_demographic_columns(raw).filter(is_populated())


def join_minority_share(
    df: DataFrame, demographics: DataFrame, *columns: str
) -> DataFrame:
    """Add ``minority_pct`` and other tract ``columns``, dropping rows whose share is unknown."""
    valid_tracts = demographics.filter(F.col("minority_pct").isNotNull())
    return df.join(
        valid_tracts.select("census_tract", "minority_pct", *columns), "census_tract"
    )
