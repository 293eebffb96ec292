"""Maintenance jobs, each run in a temporary warehouse seeded from a directory of input tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.lending import FILING_YEARS
from tractwise.operators.joins import anti_join_ids
from tractwise.plans.dataset import Dataset
from tractwise.plans.ingest.applications import (
    parse_application_records,
    select_lines_to_load,
    load_applications,
)
from tractwise.plans.ingest.demographics import (
    parse_all_tract_records,
    try_load_demographics,
    parse_tract_records,
)
from tractwise.plans.ingest.markets import filter_valid_markets
from tractwise.plans.maintenance import editions, exports, incremental, reloads
from tractwise.plans.marts.staging import STAGING_INPUT_COLUMNS
from tractwise.schemas import RAW_APPLICATIONS, RAW_DEMOGRAPHICS
from tractwise.sources import extracts, responses
from tractwise.sources.scratch import materialize, materialize_with_metrics, new_folder
from tractwise.sources.warehouse import Warehouse


def application_slice_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export decided home purchases as CSV by year and market, and read the files back."""
    dataset = Dataset(spark, data_dir)
    export_dir = new_folder(spark)
    markets = filter_valid_markets(dataset.table("market_lookup"))
    exports.export_applications(
        exports.filter_applications(dataset.table("applications"), markets),
        export_dir,
        exports.count_possible_slices(markets),
    )
    return exports.read_exported_applications(spark, export_dir)


def survey_csv_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the target states' tracts as CSV, and reload the files with schema inference."""
    dataset = Dataset(spark, data_dir)
    export_dir = new_folder(spark)
    tracts = exports.filter_survey(
        dataset.table("tract_survey"), dataset.table("target_states")
    )
    exports.export_survey(tracts, export_dir)
    return exports.reload_survey(Warehouse.temporary(spark), export_dir)


def raw_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the applications, append the last filing year's batch, and reconcile row counts."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    reloads.write_partitioned_by_slice(
        warehouse, RAW_APPLICATIONS, dataset.table("applications")
    )
    lines = select_lines_to_load(dataset.table("application_extracts"))
    batch = extracts.parse_full_records(
        lines.filter(F.col("request_year") == FILING_YEARS[-1])
    )
    return reloads.append_applications(warehouse, RAW_APPLICATIONS, batch)


def market_year_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the applications, then overwrite the (year, market) slices in the new batch."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    reloads.write_partitioned_by_slice(
        warehouse, RAW_APPLICATIONS, dataset.table("applications")
    )
    batch = extracts.parse_full_records(
        select_lines_to_load(dataset.table("application_extracts"))
    )
    return reloads.reload_slices(warehouse, RAW_APPLICATIONS, batch)


def raw_table_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-slice counts of a raw table after a load, an append and a reload.

    The earliest valid version of each file is loaded for prior years and appended for the last
    year. The latest versions of all files then overwrite their slices.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    landings = dataset.table("application_extracts")
    earliest_lines = extracts.explode_landing_lines(
        extracts.get_earliest_valid(landings)
    )
    is_prior_year = F.col("request_year") < FILING_YEARS[-1]

    def build_report(stage: str) -> DataFrame:
        slices = reloads.describe_slices(
            warehouse.read(RAW_APPLICATIONS), dataset.lookup
        )
        return materialize(slices.select(F.lit(stage).alias("stage"), "*"))

    load_applications(warehouse, earliest_lines.filter(is_prior_year))
    load_report = build_report("load")
    last_year_records = extracts.parse_full_records(
        earliest_lines.filter(~is_prior_year)
    )
    reloads.append_applications(warehouse, RAW_APPLICATIONS, last_year_records)
    append_report = build_report("append")
    latest_records = extracts.parse_full_records(select_lines_to_load(landings))
    reloads.reload_slices(warehouse, RAW_APPLICATIONS, latest_records)
    return load_report.union(append_report).union(build_report("reload"))


def survey_outage_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on the tract table after loading only invalid responses, all but one state, and all."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    dataset.link("tract_survey", warehouse, RAW_DEMOGRAPHICS)
    all_responses = dataset.table("survey_responses")
    states = dataset.table("target_states")
    valid_responses = responses.parse_responses(all_responses).filter(
        responses.is_good()
    )
    first_state = states.agg(F.min("state_fips")).first()[0]
    scenarios = {
        "outage": anti_join_ids(all_responses, valid_responses, "response_id"),
        "partial": all_responses.filter(F.col("request_state") != first_state),
        "complete": all_responses,
    }
    reports = []
    for name, batch in scenarios.items():
        report = try_load_demographics(warehouse, batch, states)
        reports.append(materialize(report.select(F.lit(name).alias("load_name"), "*")))
    return reduce(DataFrame.union, reports)


def survey_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the newer survey edition and return the tract table with each row's change type."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    dataset.link("tract_survey", warehouse, RAW_DEMOGRAPHICS)
    return editions.upsert_edition(warehouse, _read_new_survey_edition(dataset))


def survey_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each tract's survey values, with its validity interval."""
    dataset = Dataset(spark, data_dir)
    records = parse_all_tract_records(
        dataset.table("survey_responses"), dataset.table("target_states")
    )
    return editions.write_tract_history(Warehouse.temporary(spark), records)


def score_changes_after_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return score changes under the newer survey edition, including added and removed tracts."""
    dataset = Dataset(spark, data_dir)
    existing = dataset.table("tract_survey")
    merged = editions.merge_edition(existing, _read_new_survey_edition(dataset))
    return editions.compute_score_changes(dataset.denials, existing, merged)


def tract_denials_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the denial mart incrementally from the stored applications and each year's batch."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    incremental.add_delivery(
        warehouse, "initial", dataset.table("applications"), dataset.lookup
    )
    records = parse_application_records(
        dataset.table("application_extracts"), ["request_year"]
    )
    incoming, metrics = materialize_with_metrics(
        records.select("request_year", *STAGING_INPUT_COLUMNS),
        years=F.collect_set("request_year"),
    )
    for year in sorted(metrics["years"]):
        batch = incoming.filter(F.col("request_year") == year)
        incremental.add_delivery(warehouse, str(year), batch, dataset.lookup)
    return incremental.publish_mart(warehouse)


def _read_new_survey_edition(dataset: Dataset) -> DataFrame:
    return parse_tract_records(
        dataset.table("survey_responses"), dataset.table("target_states")
    )
