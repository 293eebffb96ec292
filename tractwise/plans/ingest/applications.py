"""Load landed application files into the raw table, one request year at a time.

The files are parsed and staged in a single write, which partitions the lines into records,
quarantined lines and the headers of loaded files. Loading a year then only points the table
partitions at the staged files, so it is atomic and does not affect other years.

All source columns stay strings: many mix numbers with text, and some are entirely null in a year.
"""

import logging
from collections.abc import Sequence
from functools import partial
from operator import call
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tractwise.errors import DataQualityError
from tractwise.functions.numbers import total
from tractwise.plans.ingest.raw_table import (
    SLICE,
    UNREQUESTED_PARTITION,
    YEAR,
    RawTable,
    requested_slice_partition,
)
from tractwise.schemas import APPLICATION_COLUMNS, RAW_APPLICATIONS, build_ddl
from tractwise.session import run_concurrently
from tractwise.sources import extracts, filesystem
from tractwise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "application_quarantine"
FILE_COUNTS_TABLE = "application_file_counts"

QUARANTINE_SCHEMA = (
    "extract_id bigint, file_name string, line_number int, reason string, line string"
)
_FILE_COUNTS_SCHEMA = f"file_name string, record_count bigint, {YEAR} int"


class StagedBatch(NamedTuple):
    """Parsed extracts that are staged as Parquet but not yet published to any table."""

    folder: str
    years: list[int]
    further_columns: list[str]


def select_lines_to_load(landings: DataFrame) -> DataFrame:
    """Return the lines of each file's latest valid landing, plus one row per invalid landing."""
    return extracts.explode_landing_lines(
        extracts.get_latest_valid_and_invalid(landings)
    )


def parse_application_records(
    landings: DataFrame, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the records that a load would store, for jobs that consume them directly."""
    return extracts.read_records(extracts.get_latest_valid(landings), keep_columns)


def load_applications(
    warehouse: Warehouse,
    lines: DataFrame,
    years: Sequence[int] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the given years (all by default) and return the raw table.

    ``lines`` comes from ``select_lines_to_load`` or ``extracts.read_file_lines``. With ``strict``,
    the load fails before any table changes if a row would be quarantined or a year has no files.
    """
    if years is not None:
        lines = lines.filter(F.col(YEAR).isin(*years))
    batch = write_staged_batch(warehouse, lines, strict)
    for year in sorted(set(years or ()) - set(batch.years)):
        if strict:
            raise DataQualityError(f"no file arrived for {year}")
        log.warning("%d: no file arrived", year)
    return load_years(warehouse, batch, batch.years)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Label each line with its ``kind`` and populate the columns that apply to that kind."""
    is_invalid = F.col("fault").isNotNull()
    kind = (
        F.when(is_invalid, "quarantine")
        .when(extracts.is_first_line(), "file")
        .otherwise("record")
    )
    return lines.withColumn(
        "cells", F.when(extracts.is_valid_record(), F.col("cells"))
    ).select(
        kind.alias("kind"),
        "extract_id",
        YEAR,
        "request_market",
        "file_name",
        *extracts.record_columns(),
        F.when(is_invalid, F.col("line_number")).alias("line_number"),
        F.col("fault").alias("reason"),
        F.when(is_invalid, F.col("line")).alias("line"),
    )


def write_staged_batch(
    warehouse: Warehouse, lines: DataFrame, strict: bool = False
) -> StagedBatch:
    """Parse the lines and stage them as Parquet, partitioned by year, kind and slice."""
    spark = warehouse.spark
    staging_path = warehouse.new_folder(RAW_APPLICATIONS)
    extra_columns = extracts.further_columns(lines)
    rows = classify_lines(lines).withColumns(
        {**extra_columns, SLICE: requested_slice_partition()}
    )
    rows.drop(extracts.EXTRA_COLUMNS).write.partitionBy(YEAR, "kind", SLICE).parquet(
        staging_path
    )
    years = sorted(
        int(year)
        for (year,) in filesystem.list_partition_dirs(spark, staging_path, YEAR)
    )
    batch = StagedBatch(staging_path, years, list(extra_columns))
    for year in batch.years:
        quarantine_path = _partition_path(batch, year, "quarantine")
        if strict and filesystem.exists(spark, quarantine_path):
            example = spark.read.parquet(quarantine_path).first()
            raise DataQualityError(
                f"{example.reason} in {example.file_name}; see {quarantine_path}"
            )
    if not batch.years and not warehouse.exists(RAW_APPLICATIONS):
        RawTable(warehouse).publish([])
    return batch


def load_years(
    warehouse: Warehouse, batch: StagedBatch, years: Sequence[int]
) -> DataFrame:
    """Count the staged records per file, then replace the given years' raw table partitions.

    A year that received only invalid files keeps its existing rows.
    """
    spark = warehouse.spark
    raw_table = RawTable(warehouse)
    extra_columns = batch.further_columns
    quarantine_paths = {}
    record_paths = {}
    loaded_years = []
    for year in map(str, years):
        quarantine_paths[year,] = (
            f"{_partition_path(batch, year, 'quarantine')}/{SLICE}={UNREQUESTED_PARTITION}"
        )
        slice_paths = filesystem.list_partition_dirs(
            spark, _partition_path(batch, year, "record"), SLICE
        )
        record_paths |= {
            (year, slice_key): path for (slice_key,), path in slice_paths.items()
        }
        if filesystem.exists(spark, _partition_path(batch, year, "file")):
            loaded_years.append(year)
        else:
            log.warning("%s: no good file arrived", year)

    count_tasks = [
        partial(_write_file_counts, warehouse, batch, year) for year in loaded_years
    ]
    repartition_task = partial(
        raw_table.with_strays_regrouped, record_paths, extra_columns
    )
    parts, *count_paths = run_concurrently(
        spark, call, [repartition_task, *count_tasks]
    )
    warehouse.link_partitions(
        QUARANTINE_TABLE, quarantine_paths, f"{QUARANTINE_SCHEMA}, {YEAR} int", [YEAR]
    )
    count_paths_by_year = {
        (year,): path for year, path in zip(loaded_years, count_paths)
    }
    warehouse.link_partitions(
        FILE_COUNTS_TABLE, count_paths_by_year, _FILE_COUNTS_SCHEMA, [YEAR]
    )
    return raw_table.publish(
        parts, extra_columns, replacing=lambda year, name: year in loaded_years
    )


def count_file_records(lines: DataFrame) -> DataFrame:
    """Count the valid records in each file. A header-only file has a ``record_count`` of 0."""
    return lines.groupBy(YEAR, "file_name").agg(
        F.count_if(extracts.is_valid_record()).alias("record_count")
    )


def build_row_count_report(file_counts: DataFrame) -> DataFrame:
    """Roll up file and record counts by file, year and total. The total row is always present."""
    grains = F.array(*[F.lit(grain) for grain in ("file", "year", "total")])
    exploded = file_counts.withColumns(
        {"grain": F.explode(grains), "file_count": F.lit(1)}
    )
    empty_total = file_counts.sparkSession.sql("SELECT 'total' AS grain")
    return (
        exploded.unionByName(empty_total, allowMissingColumns=True)
        .groupBy(
            "grain",
            F.when(F.col("grain") != "total", F.col(YEAR)).alias(YEAR),
            F.when(F.col("grain") == "file", F.col("file_name")).alias("file_name"),
        )
        .agg(
            total("file_count").alias("file_count"),
            total("record_count").alias("record_count"),
        )
    )


def _write_file_counts(warehouse: Warehouse, batch: StagedBatch, year: str) -> str:
    """Write the per-file counts of a year's staged records and return the output path."""
    reader = warehouse.spark.read.schema("file_name string").option(
        "recursiveFileLookup", True
    )
    files = reader.parquet(_partition_path(batch, year, "file")).withColumn(
        "records", F.lit(0)
    )
    table_name = f"incoming_{year}".replace("-", "_")
    records_path = _partition_path(batch, year, "record")
    observation = Observation()
    output_path = warehouse.new_folder(FILE_COUNTS_TABLE)
    schema = build_ddl(["file_name", *APPLICATION_COLUMNS, *batch.further_columns])
    with warehouse.external_table(table_name, records_path, schema) as records:
        counts = (
            files.union(records.select("file_name", F.lit(1)))
            .groupBy("file_name")
            .agg(F.sum("records").alias("record_count"))
            .observe(
                observation,
                F.count("*").alias("files"),
                F.sum("record_count").alias("rows"),
            )
        )
        counts.write.parquet(output_path)
    log.info(
        "%s: %d records in %d files",
        year,
        observation.get["rows"],
        observation.get["files"],
    )
    return output_path


def _partition_path(batch: StagedBatch, year: int | str, kind: str) -> str:
    return f"{batch.folder}/{YEAR}={year}/kind={kind}"
