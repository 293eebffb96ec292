"""Queries for each step of the application and survey loads, run against a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.delimited import first_line, parse_header
from tractwise.functions.lending import FILING_YEARS
from tractwise.functions.text import build_tract_id
from tractwise.plans.dataset import Dataset
from tractwise.plans.ingest import applications, demographics
from tractwise.plans.ingest.markets import filter_valid_markets
from tractwise.plans.maintenance import exports, reloads
from tractwise.schemas import (
    APPLICATION_COLUMNS,
    INPUT_SCHEMAS,
    RAW_APPLICATIONS,
    RAW_DEMOGRAPHICS,
    APPLICATION_PARTITION_KEYS,
)
from tractwise.sources import csv_files, extracts, responses
from tractwise.sources.scratch import materialize, new_folder
from tractwise.sources.warehouse import Warehouse


def extract_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each landed file starts with a header rather than an error page."""
    header_ok = extracts.has_header().alias("header_ok")
    return _read_landings(spark, data_dir).select("extract_id", "file_name", header_ok)


def clean_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and normalized name of each header column in valid landed files."""
    header_columns = F.posexplode(parse_header(first_line("body"))).alias(
        "place", "column_name"
    )
    return (
        _read_landings(spark, data_dir)
        .filter(extracts.has_header())
        .select("extract_id", header_columns)
    )


def csv_string_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed records from all landed files, preserving 'NA' and empty strings."""
    lines = extracts.get_valid_record_lines(_read_landings(spark, data_dir))
    records = lines.select("extract_id", *extracts.record_columns(markers=()))
    return records.drop(extracts.EXTRA_COLUMNS)


def null_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed records from all landed files, reading 'NA' and empty strings as null."""
    records = extracts.read_records(_read_landings(spark, data_dir), ["extract_id"])
    return records.drop(extracts.EXTRA_COLUMNS)


def extract_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the records from every market's current files by column name."""
    records = applications.parse_application_records(
        _read_landings(spark, data_dir), ["request_market"]
    )
    return records.drop(extracts.EXTRA_COLUMNS)


def application_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter raw applications to those matching a standard request, using string comparison."""
    dataset = Dataset(spark, data_dir)
    markets = filter_valid_markets(dataset.table("market_lookup"))
    return exports.filter_applications(dataset.table("applications"), markets)


def parquet_string_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage a batch as all-string Parquet and read its records before table registration."""
    lines = applications.select_lines_to_load(_read_landings(spark, data_dir))
    batch = applications.write_staged_batch(Warehouse.temporary(spark), lines)
    reader = spark.read.schema(
        f"{INPUT_SCHEMAS['applications']}, request_year int, kind string"
    )
    return (
        reader.parquet(batch.folder)
        .filter(F.col("kind") == "record")
        .drop("kind", "slice")
    )


def parquet_external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per year and market through a temporarily registered external table."""
    path = Dataset(spark, data_dir).path("applications")
    schema = INPUT_SCHEMAS["applications"]
    with Warehouse.temporary(spark).external_table("incoming", path, schema) as table:
        return materialize(
            table.groupBy(*APPLICATION_PARTITION_KEYS).agg(
                F.count("*").alias("row_count")
            )
        )


def table_replace_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first filing year's earliest file versions, then overwrite with the latest."""
    landings = _read_landings(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    earliest_lines = extracts.explode_landing_lines(
        extracts.get_earliest_valid(landings)
    )
    applications.load_applications(warehouse, earliest_lines, FILING_YEARS[:1])
    latest_lines = applications.select_lines_to_load(landings)
    raw = applications.load_applications(warehouse, latest_lines, FILING_YEARS[:1])
    return raw.select(*APPLICATION_COLUMNS)


def table_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first filing year, append all other years and return the raw table."""
    lines = applications.select_lines_to_load(_read_landings(spark, data_dir))
    warehouse = Warehouse.temporary(spark)
    applications.load_applications(warehouse, lines, FILING_YEARS[:1])
    remaining_records = extracts.parse_full_records(
        lines.filter(F.col("request_year") != FILING_YEARS[0])
    )
    reloads.append_applications(warehouse, RAW_APPLICATIONS, remaining_records)
    return warehouse.read(RAW_APPLICATIONS).select("request_year", *APPLICATION_COLUMNS)


def json_matrix_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the records of each valid response using that response's header."""
    dataset = Dataset(spark, data_dir)
    survey_responses = dataset.table("survey_responses")
    states = dataset.table("target_states")
    labelled = responses.join_state_abbr(
        survey_responses, states, "request_state", "left"
    )
    return responses.accepted(
        responses.explode_response_records(responses.parse_responses(labelled))
    )


def survey_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the records from every state's current pages, tagged with their source response."""
    dataset = Dataset(spark, data_dir)
    survey_responses = dataset.table("survey_responses")
    states = dataset.table("target_states")
    return demographics.parse_tract_records(survey_responses, states)


def survey_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the tract survey to the target states."""
    dataset = Dataset(spark, data_dir)
    return exports.filter_survey(
        dataset.table("tract_survey"), dataset.table("target_states")
    )


def tract_id_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each survey tract's ID from its state, county and tract codes."""
    id_columns = ("state", "county", "tract")
    survey = Dataset(spark, data_dir).table("tract_survey")
    return survey.select(*id_columns, build_tract_id(*id_columns).alias("census_tract"))


def state_label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each survey tract's state abbreviation; null outside the target states."""
    dataset = Dataset(spark, data_dir)
    tracts = dataset.table("tract_survey").select("state", "census_tract")
    return responses.join_state_abbr(
        tracts, dataset.table("target_states"), "state", "left"
    )


def csv_ordered_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the tract survey through CSV with an explicit schema."""
    return csv_files.read_csv(
        spark, _write_survey_csv(spark, data_dir), INPUT_SCHEMAS["tract_survey"]
    )


def csv_inferred_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the tract table from CSV with schema inference, which drops IDs' leading zeros."""
    warehouse = Warehouse.temporary(spark)
    Dataset(spark, data_dir).link("tract_survey", warehouse, RAW_DEMOGRAPHICS)
    inferred = csv_files.read_csv_inferred(spark, _write_survey_csv(spark, data_dir))
    return warehouse.replace(RAW_DEMOGRAPHICS, inferred)


def _read_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table("application_extracts")


def _write_survey_csv(spark: SparkSession, data_dir: str) -> str:
    output_dir = new_folder(spark)
    exports.export_survey(Dataset(spark, data_dir).table("tract_survey"), output_dir)
    return output_dir
