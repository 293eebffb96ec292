"""Lender analysis queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tractwise.plans.dataset import Dataset
from tractwise.plans.lenders import competition
from tractwise.plans.lenders.expansion import expansion_recommendations
from tractwise.sources.scratch import materialize


def lender_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lender count, concentration and top lender for each scored tract."""
    dataset = Dataset(spark, data_dir)
    return competition.lender_concentration(dataset.scores, dataset.purchases)


def lender_peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each lender's application share from minority-majority tracts with its size peers."""
    dataset = Dataset(spark, data_dir)
    return competition.lender_peer_comparison(dataset.purchases, dataset.demographics)


def lender_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lenders retained, gained and lost in the last year, by market and tract type."""
    dataset = Dataset(spark, data_dir)
    return competition.lender_turnover(dataset.purchases, dataset.demographics)


def lender_footprint_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lender's five closest competitors by overlap in the tracts where they lend."""
    presence = competition.lender_presence(Dataset(spark, data_dir).purchases)
    return competition.find_closest_competitors(materialize(presence))


def lender_expansion_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new high-scoring tracts per lender, based on where similar lenders lend."""
    dataset = Dataset(spark, data_dir)
    return expansion_recommendations(dataset.scores, dataset.purchases)
