"""Aggregation, approximation and sampling queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tractwise.plans.dataset import Dataset
from tractwise.plans.summaries import boundaries, review, sketches, totals
from tractwise.sources.warehouse import Warehouse


def tract_denial_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tract's application volume and denial rate year over year."""
    return totals.tract_denial_trend(Dataset(spark, data_dir).purchases)


def tract_boundary_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate yearly counts to the new tract boundaries so that years are comparable."""
    dataset = Dataset(spark, data_dir)
    return boundaries.allocate_counts_to_new_tracts(
        dataset.staged, dataset.table("tract_crosswalk")
    )


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up denial metrics and distinct lender counts by tract, county, state and overall."""
    return totals.geography_rollup(Dataset(spark, data_dir).purchases)


def denial_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute denial metrics for every combination of year, market, race group and loan type."""
    return totals.denial_cube(Dataset(spark, data_dir).purchases)


def frequent_denial_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lender, market and reason combinations that account for at least 0.1% of denials."""
    return totals.frequent_denial_sources(Dataset(spark, data_dir).purchases)


def approx_loan_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate loan amount quantiles by market, race group and outcome."""
    return sketches.approx_loan_quantiles(Dataset(spark, data_dir).purchases)


def approx_lender_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct tracts per lender, by year and overall, from stored yearly sketches."""
    purchases = Dataset(spark, data_dir).purchases
    return sketches.estimate_lender_reach(
        sketches.write_reach_sketches(Warehouse.temporary(spark), purchases)
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible, weighted sample of collateral denials per lender and race group."""
    return review.sample_denials_for_review(Dataset(spark, data_dir).purchases)
