"""Ingestion queries that load a directory of input tables into a temporary warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tractwise.plans.dataset import Dataset
from tractwise.plans.ingest import applications
from tractwise.plans.ingest.demographics import load_demographics
from tractwise.schemas import APPLICATION_COLUMNS
from tractwise.sources import extracts
from tractwise.sources.warehouse import Warehouse


def ingest_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed files for all years and return the raw application table."""
    lines = applications.select_lines_to_load(
        Dataset(spark, data_dir).table("application_extracts")
    )
    raw_df = applications.load_applications(Warehouse.temporary(spark), lines)
    return raw_df.select("request_year", "file_name", *APPLICATION_COLUMNS)


def ingest_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that a load would ingest per file, per year and in total."""
    landings = extracts.get_latest_valid(
        Dataset(spark, data_dir).table("application_extracts")
    )
    file_counts = applications.count_file_records(
        extracts.explode_landing_lines(landings)
    )
    return applications.build_row_count_report(file_counts)


def ingest_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the responses for the target states and return the raw tract table."""
    dataset = Dataset(spark, data_dir)
    responses = dataset.table("survey_responses")
    states = dataset.table("target_states")
    warehouse = Warehouse.temporary(spark)
    return load_demographics(warehouse, responses, states, allow_missing_states=True)
