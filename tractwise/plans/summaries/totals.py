"""Denial metrics aggregated by year, geography and dashboard filter dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.functions.lending import OUTCOME_COUNT_COLUMNS, is_denied, outcome_counts
from tractwise.functions.numbers import ratio, sum_columns, total
from tractwise.operators.joins import with_previous_period
from tractwise.plans.marts.denials import (
    MIN_APPLICATIONS,
    RATE_COLUMNS,
    TRACT_KEYS,
    denial_rates,
)
from tractwise.sources.scratch import materialize, materialize_with_metrics

GEOGRAPHY_COLUMNS = ("state_code", "county_code", "census_tract")
CUBE_DIMENSIONS = ("activity_year", "msa_md", "race_group", "loan_type")


def tract_denial_trend(
    purchases: DataFrame, min_applications: int = MIN_APPLICATIONS
) -> DataFrame:
    """Compute yearly volume and denial rate per tract, with prior-year values and rate trend."""
    yearly_metrics = materialize(
        purchases.filter(
            F.col("census_tract").isNotNull() & F.col("activity_year").isNotNull()
        )
        .groupBy(*TRACT_KEYS, "activity_year")
        .agg(*outcome_counts())
        .filter(F.col("applications") >= min_applications)
        .withColumn("denial_rate", ratio("denials", "applications"))
        .drop("collateral_denials")
    )
    lag_columns = {
        "applications": "previous_applications",
        "denial_rate": "previous_denial_rate",
    }
    rate_change = F.col("denial_rate") - F.col("previous_denial_rate")
    direction = (
        F.when(rate_change > 0, "up")
        .when(rate_change < 0, "down")
        .when(rate_change == 0, "flat")
    )
    year_over_year = with_previous_period(
        yearly_metrics, TRACT_KEYS, "activity_year", lag_columns
    )
    return year_over_year.withColumn("direction", direction)


def geography_rollup(purchases: DataFrame) -> DataFrame:
    """Roll up denial metrics and distinct lender counts by tract, county, state and overall.

    Pre-aggregating by tract and lender avoids replicating application rows for each rollup level.
    """
    grain = (
        F.when(F.grouping("state_code") == 1, "total")
        .when(F.grouping("county_code") == 1, "state")
        .when(F.grouping("census_tract") == 1, "county")
        .otherwise("tract")
    )
    return (
        purchases.groupBy(*GEOGRAPHY_COLUMNS, "lei")
        .agg(
            *outcome_counts(), total("loan_amount", is_denied()).alias("denied_amount")
        )
        .rollup(*GEOGRAPHY_COLUMNS)
        .agg(
            grain.alias("grain"),
            *sum_columns(*OUTCOME_COUNT_COLUMNS, "denied_amount"),
            F.count_distinct("lei").alias("lenders"),
        )
        .select(
            "grain",
            *GEOGRAPHY_COLUMNS,
            "applications",
            "denials",
            ratio("denials", "applications").alias("denial_rate"),
            "collateral_denials",
            "lenders",
            "denied_amount",
        )
    )


def denial_cube(purchases: DataFrame) -> DataFrame:
    """Compute denial metrics for every combination of filter dimensions.

    ``rolled_up`` is the grouping ID bitmask: a bit is set when its dimension is aggregated over,
    with the first dimension as the most significant bit.
    """
    return (
        purchases.groupBy(*CUBE_DIMENSIONS)
        .agg(*outcome_counts())
        .cube(*CUBE_DIMENSIONS)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *sum_columns(*OUTCOME_COUNT_COLUMNS),
        )
        .withColumns(denial_rates("applications", "denials"))
        .select("rolled_up", *CUBE_DIMENSIONS, "applications", "denials", *RATE_COLUMNS)
    )


def frequent_denial_sources(
    purchases: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Find lender, market and reason combinations with at least ``1 / inverse_support`` of denials.

    The counts are exact: partial aggregation shrinks the shuffle about as much as a sketch would.
    """
    group_keys = ["lei", "msa_md", "denial_reason_1"]
    denials = purchases.filter(is_denied()).dropna(subset=["lei", "denial_reason_1"])
    counts, metrics = materialize_with_metrics(
        denials.groupBy(*group_keys).agg(F.count("*").alias("denial_estimate")),
        denials=total("denial_estimate"),
    )
    heavy_hitters = counts.filter(
        F.col("denial_estimate") * inverse_support >= metrics["denials"]
    )
    return heavy_hitters.withColumn(
        "total_denials", F.lit(metrics["denials"]).cast("bigint")
    )
