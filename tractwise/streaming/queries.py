"""Queries that backfill each streaming job into a temporary warehouse from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tractwise.plans.dataset import Dataset
from tractwise.sources.extracts import EXTRA_COLUMNS
from tractwise.sources.warehouse import Warehouse
from tractwise.streaming.applications import ApplicationStream, DenialStream
from tractwise.streaming.job import StreamJob, replay_as_stream
from tractwise.streaming.monitoring import DownloadAlerts, LandingMonitor
from tractwise.streaming.survey import SurveyStream


def stream_ingest_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the raw application table incrementally as files arrive."""
    applications_df = _run_backfill(
        ApplicationStream(Warehouse.temporary(spark)), Dataset(spark, data_dir)
    )
    return applications_df.drop(EXTRA_COLUMNS)


def stream_tract_denials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the denial mart incrementally as files arrive or are replaced."""
    dataset = Dataset(spark, data_dir)
    return _run_backfill(
        DenialStream(Warehouse.temporary(spark), dataset.lookup), dataset
    )


def stream_survey_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest survey record for each tract as responses arrive."""
    dataset = Dataset(spark, data_dir)
    return _run_backfill(
        SurveyStream(Warehouse.temporary(spark), dataset.table("target_states")),
        dataset,
    )


def stream_landing_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate download counts, failures and bytes by hour and market."""
    return _run_backfill(
        LandingMonitor(Warehouse.temporary(spark)), Dataset(spark, data_dir)
    )


def stream_failed_download_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed downloads with no successful retry within an hour."""
    job = DownloadAlerts(Warehouse.temporary(spark))
    _run_backfill(job, Dataset(spark, data_dir))
    return job.close()


def _run_backfill(job: StreamJob, dataset: Dataset) -> DataFrame:
    return job.catch_up(
        replay_as_stream(dataset.spark, dataset.path(job.source), job.source)
    )
