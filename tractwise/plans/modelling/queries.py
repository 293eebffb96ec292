"""Query entry points that fit each model on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tractwise.plans.dataset import Dataset
from tractwise.plans.modelling import (
    home_values,
    lender_effects,
    market_models,
    rank_structure,
)
from tractwise.plans.modelling.denial_risk import denial_risk
from tractwise.sources.warehouse import Warehouse


def denial_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict denial risk from financial features for the latest filing year's applications."""
    return denial_risk(Warehouse.temporary(spark), Dataset(spark, data_dir).purchases)


def adjusted_collateral_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate minority share's effect on collateral denial odds per market, net of finances."""
    dataset = Dataset(spark, data_dir)
    return market_models.adjusted_collateral_odds(
        dataset.purchases, dataset.demographics
    )


def shrunken_denial_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an empirical Bayes denial rate for every tract, including low-volume tracts."""
    return market_models.shrunken_denial_rates(Dataset(spark, data_dir).purchases)


def lender_tract_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each lender's and each tract's effect on the denial rate."""
    return lender_effects.lender_tract_effects(Dataset(spark, data_dir).purchases)


def tract_undervaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tract's property values with those predicted by buyer income."""
    return home_values.tract_undervaluation(Dataset(spark, data_dir).purchases)


def home_value_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return median home values, imputing missing ACS values from income and density."""
    dataset = Dataset(spark, data_dir)
    return home_values.home_value_imputation(
        dataset.demographics, dataset.table("tract_gazetteer")
    )


def tract_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the scored tracts into six segments by their four ranks."""
    return rank_structure.tract_segments(Dataset(spark, data_dir).scores)


def score_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PCA on the four ranks as a check on the manually chosen score weights."""
    return rank_structure.score_principal_components(Dataset(spark, data_dir).scores)
