"""Query entry points for score variants and demand estimates, computed from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tractwise.plans.dataset import Dataset
from tractwise.plans.opportunity import backtest, demand, linkage, stability, variants


def within_metro_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tract's within-metro score alongside its global score."""
    data = Dataset(spark, data_dir)
    return variants.within_metro_score(data.scores, data.metros)


def yearly_opportunity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score tracts by year, to distinguish a persistent opportunity from a one-year anomaly."""
    data = Dataset(spark, data_dir)
    return variants.yearly_opportunity_score(data.purchases, data.demographics)


def lender_tract_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the opportunity score for each lender-tract pair."""
    data = Dataset(spark, data_dir)
    return variants.lender_tract_score(data.purchases, data.demographics)


def approx_opportunity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the opportunity score from approximate ranks, for a faster refresh."""
    data = Dataset(spark, data_dir)
    return variants.approx_opportunity_score(data.denials, data.demographics)


def score_weight_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how sensitive each tract's rank within its metro is to the score weights."""
    data = Dataset(spark, data_dir)
    return stability.score_weight_sensitivity(
        data.denials, data.demographics, data.metros
    )


def score_bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap each score's 95% interval and the tract's probability of a metro top-50 rank."""
    data = Dataset(spark, data_dir)
    return stability.score_bootstrap_intervals(
        data.purchases, data.demographics, data.metros
    )


def unmet_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative denied loan amount over each metro's ranked tracts."""
    data = Dataset(spark, data_dir)
    return demand.unmet_demand(data.scores, data.purchases, data.metros)


def thinly_served_tracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find populated tracts with a lending rate far below their county's."""
    data = Dataset(spark, data_dir)
    return demand.thinly_served_tracts(data.purchases, data.demographics)


def score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the score against volume as a predictor of the next year's collateral denials."""
    scores = yearly_opportunity_score(spark, data_dir)
    return backtest.score_backtest(scores, Dataset(spark, data_dir).staged)


def denials_served_elsewhere(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each tract's denials likely served by another lender, and the unmet loan amount."""
    return linkage.denials_served_elsewhere(Dataset(spark, data_dir).purchases)
