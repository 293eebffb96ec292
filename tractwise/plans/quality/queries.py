"""Query entry points for the data quality checks, run on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tractwise.plans.dataset import Dataset
from tractwise.plans.ingest.applications import parse_application_records
from tractwise.plans.quality import attrition, consistency, deliveries, raw_tables
from tractwise.plans.quality.double_loads import repair_double_loads
from tractwise.plans.quality.outliers import write_outlier_review
from tractwise.sources.warehouse import Warehouse


def extract_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each landed file's header, ragged lines, truncation and load status."""
    return deliveries.extract_audit(
        Dataset(spark, data_dir).table("application_extracts")
    )


def extract_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns that are present, missing, reordered or empty in each year's files."""
    return deliveries.extract_schema_drift(
        Dataset(spark, data_dir).table("application_extracts")
    )


def extract_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the record changes between consecutive downloads of each file."""
    return deliveries.extract_restatements(
        Dataset(spark, data_dir).table("application_extracts")
    )


def delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which years and markets need to be fetched again."""
    data = Dataset(spark, data_dir)
    return deliveries.delivery_gaps(data.table("application_extracts"), data.lookup)


def survey_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each survey response for errors, malformed JSON and ragged records."""
    data = Dataset(spark, data_dir)
    responses = data.table("survey_responses")
    states = data.table("target_states")
    return deliveries.survey_response_audit(responses, states)


def malformed_number_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed values in raw numeric columns and quarantine their rows."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    return raw_tables.audit_malformed_numbers(
        warehouse, data.table("applications"), data.lookup
    )


def application_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw application column by year."""
    return raw_tables.profile_columns(Dataset(spark, data_dir).table("applications"))


def survey_value_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracts with sentinel values, missing values or subgroups that exceed their totals."""
    return raw_tables.survey_value_checks(
        Dataset(spark, data_dir).table("tract_survey")
    )


def double_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag (year, market) partitions that were loaded twice and write a repaired table."""
    raw = Dataset(spark, data_dir).table("applications")
    return repair_double_loads(Warehouse.temporary(spark), raw)


def staging_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the applications dropped at each step before scoring, per market."""
    data = Dataset(spark, data_dir)
    return attrition.staging_funnel(
        data.table("applications"), data.lookup, data.demographics
    )


def unmatched_tracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find application tract IDs with no demographics match, with a repaired ID where possible."""
    data = Dataset(spark, data_dir)
    return attrition.unmatched_tracts(data.purchases, data.table("tract_survey"))


def application_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return robust statistics and outlier counts for amounts; write outliers to a review table."""
    return write_outlier_review(
        Warehouse.temporary(spark), Dataset(spark, data_dir).purchases
    )


def filing_contradictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each lender's violations of the cross-field consistency rules."""
    return consistency.filing_contradictions(
        Dataset(spark, data_dir).table("applications")
    )


def tract_market_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracts filed under multiple markets, which the marts aggregate separately."""
    return consistency.tract_market_conflicts(Dataset(spark, data_dir).purchases)


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in categorical columns between the landed files and stored applications."""
    data = Dataset(spark, data_dir)
    incoming = parse_application_records(data.table("application_extracts"))
    return consistency.delivery_drift(data.table("applications"), incoming)
