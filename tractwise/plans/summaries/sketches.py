"""Approximate aggregates using sketches whose size is independent of the application count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.functions.numbers import sum_columns
from tractwise.sources.warehouse import Warehouse

LOAN_PERCENTILES = (10, 50, 90, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

REACH_SKETCHES_TABLE = "lender_reach_summaries"
# 2**14 registers: at most 16 KB for a standard error of 0.8%.
REACH_HLL_PRECISION = 14


def approx_loan_quantiles(purchases: DataFrame) -> DataFrame:
    """Estimate loan amount quantiles by market, race group and outcome."""
    probabilities = [percentile / 100 for percentile in LOAN_PERCENTILES]
    quantiles = F.percentile_approx("loan_amount", probabilities, QUANTILE_ACCURACY)
    return (
        purchases.groupBy("msa_md", "race_group", "action_taken")
        .agg(
            F.count("loan_amount").alias("applications"),
            F.min("loan_amount").alias("min_amount"),
            F.max("loan_amount").alias("max_amount"),
            *[
                quantiles[i].alias(f"amount_p{p}")
                for i, p in enumerate(LOAN_PERCENTILES)
            ],
        )
        .filter(F.col("applications") > 0)
    )


def write_reach_sketches(warehouse: Warehouse, purchases: DataFrame) -> DataFrame:
    """Write HLL sketches of tracts per lender and year, overwriting only the input's years."""
    sketches = (
        purchases.dropna(subset=["lei", "census_tract", "activity_year"])
        .groupBy("lei", "activity_year")
        .agg(
            F.count("*").alias("applications"),
            F.hll_sketch_agg(F.xxhash64("census_tract"), REACH_HLL_PRECISION).alias(
                "tracts"
            ),
        )
    )
    return warehouse.replace_partitions(REACH_SKETCHES_TABLE, sketches, "activity_year")


def estimate_lender_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct tracts per lender and year; rows with a null year cover all years."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("tracts"))
    grouped = sketches.groupingSets(
        [["lei", "activity_year"], ["lei"]], "lei", "activity_year"
    )
    return grouped.agg(*sum_columns("applications"), estimate.alias("tract_estimate"))
