"""Detect outlier amounts per market and year using the median absolute deviation (MAD).

The mean and standard deviation would be skewed by the outliers they are meant to detect.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.functions.numbers import sum_columns, total
from tractwise.operators.joins import join_null_safe, checkpoint_lookup
from tractwise.operators.ranking import with_cumulative_counts, exact_quantiles
from tractwise.operators.reshaping import value_counts
from tractwise.sources.scratch import materialize
from tractwise.sources.warehouse import Warehouse

OUTLIER_REVIEW_TABLE = "outlier_review"
CHECKED_COLUMNS = ("loan_amount", "property_value", "income")
# A value is an outlier if it is more than this many MADs from the median.
MAD_THRESHOLD = 10

_MARKET_YEAR_KEYS = ["msa_md", "activity_year"]
_GROUP_KEYS = [*_MARKET_YEAR_KEYS, "column_name"]
_CONTEXT_COLUMNS = [
    *_MARKET_YEAR_KEYS,
    "lei",
    "census_tract",
    "action_taken",
    "loan_type",
]


def compute_robust_stats(
    purchases: DataFrame, columns: Sequence[str] = CHECKED_COLUMNS
) -> DataFrame:
    """Compute the exact median, MAD and outlier count per market, year and column.

    The applications are scanned once; all later steps use the counts of distinct values.
    """
    counts = materialize(
        value_counts(purchases, _MARKET_YEAR_KEYS, columns).dropna(subset=["value"])
    )
    medians = _compute_median(counts, "value", "median_value")
    abs_deviation = F.abs(F.col("value") - F.col("median_value")).alias("distance")
    deviations = materialize(
        join_null_safe(counts, medians, _GROUP_KEYS)
        .groupBy(*_GROUP_KEYS, "median_value", abs_deviation)
        .agg(*sum_columns("count"))
    )
    return (
        join_null_safe(
            deviations,
            _compute_median(deviations, "distance", "median_deviation"),
            _GROUP_KEYS,
        )
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.sum("count").alias("value_count"),
            F.max("median_value").alias("median_value"),
            F.max("median_deviation").alias("median_deviation"),
            total("count", _is_outlier(F.col("distance"))).alias("outlier_count"),
        )
    )


def find_outlier_applications(
    purchases: DataFrame, stats: DataFrame, columns: Sequence[str] = CHECKED_COLUMNS
) -> DataFrame:
    """Return one row per application and outlier ``column_name``, with the group median and MAD."""
    unpivoted = purchases.unpivot(
        [*_CONTEXT_COLUMNS, *columns], list(columns), "column_name", "value"
    )
    baselines = stats.select(*_GROUP_KEYS, "median_value", "median_deviation")
    is_outlier = _is_outlier(F.abs(F.col("value") - F.col("median_value")))
    return join_null_safe(unpivoted, baselines, _GROUP_KEYS).filter(is_outlier)


def write_outlier_review(warehouse: Warehouse, purchases: DataFrame) -> DataFrame:
    """Write outliers to the review table and return the statistics used to detect them."""
    stats = materialize(compute_robust_stats(purchases))
    warehouse.replace(OUTLIER_REVIEW_TABLE, find_outlier_applications(purchases, stats))
    return stats


def _compute_median(counts: DataFrame, value_column: str, alias: str) -> DataFrame:
    ranked = with_cumulative_counts(counts, _GROUP_KEYS, value_column, "count")
    return checkpoint_lookup(
        ranked.groupBy(*_GROUP_KEYS).agg(
            *exact_quantiles(value_column, "count", {alias: 0.5})
        )
    )


def _is_outlier(abs_deviation: Column) -> Column:
    mad = F.col("median_deviation")
    return (mad > 0) & (abs_deviation > mad * MAD_THRESHOLD)
