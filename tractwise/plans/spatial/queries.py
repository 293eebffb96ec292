"""Spatial analysis queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tractwise.plans.dataset import Dataset
from tractwise.plans.marts.scoring import join_demographics
from tractwise.plans.spatial import neighbours, territories


def neighbourhood_denial_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate denial metrics within 2 km of each tract to smooth the map."""
    dataset = Dataset(spark, data_dir)
    return neighbours.neighbourhood_denial_rates(dataset.purchases, dataset.centroids)


def nearest_comparison_tracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each minority-majority tract's three nearest white-majority tracts in its market."""
    dataset = Dataset(spark, data_dir)
    tracts = join_demographics(dataset.denials, dataset.demographics)
    return neighbours.nearest_comparison_tracts(tracts, dataset.centroids)


def denial_spatial_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether denial rates are spatially clustered or dispersed in each market."""
    dataset = Dataset(spark, data_dir)
    return neighbours.denial_spatial_autocorrelation(dataset.denials, dataset.centroids)


def opportunity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group neighbouring high-scoring tracts into contiguous clusters."""
    dataset = Dataset(spark, data_dir)
    return territories.opportunity_clusters(dataset.scores, dataset.centroids)


def branch_site_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select up to five branch sites per metro by collateral denial coverage."""
    dataset = Dataset(spark, data_dir)
    tracts = join_demographics(dataset.denials, dataset.demographics)
    return territories.branch_site_selection(tracts, dataset.metros, dataset.centroids)
