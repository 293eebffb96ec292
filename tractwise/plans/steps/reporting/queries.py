"""Queries for each dashboard reporting step, run against a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.lending import tract_type
from tractwise.plans.dataset import Dataset
from tractwise.plans.marts.denials import TRACT_KEYS
from tractwise.plans.marts.metros import join_metros

_SCORE_COLUMNS = (*TRACT_KEYS, "opportunity_score")


def metro_label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the metro name to each score."""
    dataset = Dataset(spark, data_dir)
    return join_metros(dataset.scores, dataset.metros, "left").select(
        *_SCORE_COLUMNS, "short_name"
    )


def centroid_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tract ID and coordinates parsed from each gazetteer row."""
    return Dataset(spark, data_dir).centroids


def tract_majority_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each populated tract's majority group, if any, for the denial reason chart."""
    tracts = Dataset(spark, data_dir).demographics
    return tracts.select(
        "census_tract", "minority_pct", tract_type().alias("tract_type")
    )
