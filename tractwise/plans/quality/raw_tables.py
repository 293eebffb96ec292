"""Value checks on the raw application and survey tables."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.functions.lending import EXEMPT
from tractwise.functions.numbers import widen_integer, parse_decimal, total
from tractwise.functions.text import normalize_tract_id
from tractwise.operators.reshaping import value_counts
from tractwise.plans.marts import staging
from tractwise.schemas import APPLICATION_COLUMNS, SURVEY_VARIABLES
from tractwise.sources.warehouse import Warehouse

MALFORMED_APPLICATIONS_TABLE = "malformed_applications"


def audit_malformed_numbers(
    warehouse: Warehouse, raw: DataFrame, lookup: DataFrame, strict: bool = False
) -> DataFrame:
    """Quarantine the applications with a malformed number, and count each invalid value.

    ``staged_rows`` counts the rows that still reach the marts. With ``strict``, any malformed
    value raises an error, after the quarantine table is written so that it can be inspected.
    """
    quarantined = warehouse.replace(
        MALFORMED_APPLICATIONS_TABLE, staging.find_malformed_rows(raw)
    )
    if strict:
        staging.raise_if_malformed(quarantined)
    columns = list(staging.NUMERIC_COLUMN_PARSERS)
    with_raw_values = quarantined.withColumn(
        "texts", F.map_from_arrays(F.lit(columns), F.array(*columns))
    )
    typed = staging.flag_target_markets(
        staging.cast_applications(with_raw_values), lookup
    )
    is_staged = F.col("is_target_market") & staging.is_decided() & staging.is_purchase()
    return (
        typed.withColumn("column_name", F.explode("failing_columns"))
        .groupBy("column_name", F.col("texts")[F.col("column_name")].alias("raw_value"))
        .agg(
            F.count("*").alias("row_count"), F.count_if(is_staged).alias("staged_rows")
        )
    )


def profile_columns(raw: DataFrame) -> DataFrame:
    """Profile each application column by year: null, exempt, numeric and distinct counts.

    Values are pre-aggregated, so each distinct string is evaluated only once.
    """
    value = F.col("value")
    return (
        value_counts(raw, ["activity_year"], APPLICATION_COLUMNS)
        .groupBy("activity_year", "column_name")
        .agg(
            total("count").alias("row_count"),
            total("count", value.isNull()).alias("null_count"),
            total("count", value == EXEMPT).alias("exempt_count"),
            total("count", parse_decimal(value).isNotNull()).alias("numeric_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def survey_value_checks(survey: DataFrame) -> DataFrame:
    """Return one row for each validation rule that a tract's survey estimates violate."""
    estimates = [F.col(code) for code in SURVEY_VARIABLES]
    population = F.col("b01003_001e")
    race_total = F.col("b02001_001e")
    rules = {
        "missing_value": reduce(or_, [estimate.isNull() for estimate in estimates]),
        "negative_value": F.least(*estimates) < 0,
        "no_population": population == 0,
        "race_total_differs": race_total != population,
        "race_groups_exceed_total": widen_integer("b02001_002e")
        + widen_integer("b02001_003e")
        > race_total,
        "hispanic_exceeds_total": F.col("b03003_003e") > F.col("b03003_001e"),
    }
    violations = F.array(
        *[F.when(is_violated, name) for name, is_violated in rules.items()]
    )
    checked = survey.select(
        normalize_tract_id("census_tract").alias("census_tract"),
        F.explode(violations).alias("rule_name"),
    )
    return checked.filter(F.col("rule_name").isNotNull())
