"""Staging views and marts, each built in a temporary warehouse from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tractwise import schemas
from tractwise.plans.dataset import Dataset
from tractwise.plans.ingest.applications import select_lines_to_load
from tractwise.plans.marts import transform
from tractwise.plans.marts.refresh import run_refresh
from tractwise.sources.warehouse import Warehouse


def staged_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return decided home purchases in the target markets, typed and classified."""
    return transform.publish_staged_applications(
        _build_application_warehouse(Dataset(spark, data_dir))
    )


def staged_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return populated tracts with normalized IDs, renamed survey variables and minority share."""
    warehouse = Warehouse.temporary(spark)
    Dataset(spark, data_dir).link("tract_survey", warehouse, schemas.RAW_DEMOGRAPHICS)
    return transform.publish_staged_demographics(warehouse)


def tract_denials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the denial mart: volume, denial rates and denial reasons per tract and market."""
    return _build_denial_mart_warehouse(Dataset(spark, data_dir)).read(
        schemas.TRACT_DENIALS
    )


def opportunity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the score mart by ranking all tracts on four metrics and combining the ranks."""
    dataset = Dataset(spark, data_dir)
    warehouse = _build_denial_mart_warehouse(dataset)
    dataset.link("tract_survey", warehouse, schemas.RAW_DEMOGRAPHICS)
    transform.publish_staged_demographics(warehouse)
    return transform.build_score_mart(warehouse)


def missing_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return target markets missing from the denial mart. An empty result passes the check."""
    return transform.check_coverage(
        _build_denial_mart_warehouse(Dataset(spark, data_dir))
    )


def transform_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full transform and describe the five relations it produces."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    dataset.link("applications", warehouse, schemas.RAW_APPLICATIONS)
    dataset.link("tract_survey", warehouse, schemas.RAW_DEMOGRAPHICS)
    transform.run_transform(warehouse, dataset.table("market_lookup"))
    return transform.describe_relations(warehouse)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the score mart from the landing files instead of the stored raw tables."""
    dataset = Dataset(spark, data_dir)
    return run_refresh(
        Warehouse.temporary(spark),
        "refresh",
        select_lines_to_load(dataset.table("application_extracts")),
        dataset.table("survey_responses"),
        dataset.table("target_states"),
        dataset.table("market_lookup"),
        allow_missing_states=True,
    )


def _build_application_warehouse(dataset: Dataset) -> Warehouse:
    warehouse = Warehouse.temporary(dataset.spark)
    dataset.link("applications", warehouse, schemas.RAW_APPLICATIONS)
    warehouse.publish_view(schemas.MARKET_LOOKUP, lambda: dataset.lookup)
    return warehouse


def _build_denial_mart_warehouse(dataset: Dataset) -> Warehouse:
    warehouse = _build_application_warehouse(dataset)
    transform.publish_staged_applications(warehouse)
    transform.build_denial_mart(warehouse)
    return warehouse
