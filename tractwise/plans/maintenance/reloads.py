"""Append or reload a new batch into an existing table of raw applications.

Appending does not deduplicate, so a batch that overlaps the table creates duplicate rows.
Reloading overwrites the (year, market) slices in the batch and is idempotent.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.errors import DataQualityError
from tractwise.functions.lending import DENIED, is_denied
from tractwise.functions.numbers import total
from tractwise.plans.ingest.raw_table import (
    IRREGULAR_PARTITION,
    SLICE,
    UNREQUESTED_PARTITION,
    RawTable,
    further_names,
)
from tractwise.plans.marts.staging import filter_decided_purchases
from tractwise.schemas import APPLICATION_COLUMNS, APPLICATION_PARTITION_KEYS, build_ddl
from tractwise.sources.scratch import materialize, materialize_with_metrics
from tractwise.sources.warehouse import Warehouse


def write_partitioned_by_slice(
    warehouse: Warehouse, table: str, df: DataFrame
) -> DataFrame:
    """Overwrite a raw table with applications read from a table rather than from files."""
    raw_table = RawTable(warehouse, table)
    return raw_table.publish(
        raw_table.write_whole(df), further_names(df), lambda year, name: True
    )


def append_applications(
    warehouse: Warehouse, table: str, batch: DataFrame
) -> DataFrame:
    """Append records unchanged and return the before, appended and after row counts per slice.

    ``batch`` holds records in the format of ``extracts.parse_full_records``. The counts are
    computed independently, and ``DataQualityError`` is raised if they do not reconcile.
    """
    raw_table = RawTable(warehouse, table)
    extra_columns = further_names(batch)
    counts_before = materialize(
        _count_rows_by_slice(warehouse.read(table), "rows_before")
    )
    written_paths = raw_table.write_delivered(batch)
    appended = warehouse.spark.read.schema(
        build_ddl(APPLICATION_PARTITION_KEYS)
    ).parquet(*written_paths.values())
    published = raw_table.publish(
        raw_table.with_strays_regrouped(written_paths, extra_columns), extra_columns
    )
    counts = (
        counts_before,
        _count_rows_by_slice(appended, "rows_appended"),
        _count_rows_by_slice(published, "rows_after"),
    )
    is_mismatch = F.col("rows_before") + F.col("rows_appended") != F.col("rows_after")
    report, metrics = materialize_with_metrics(
        _outer_join_counts(*counts), off=F.count_if(is_mismatch)
    )
    if metrics["off"]:
        raise DataQualityError(
            f"the counts of {metrics['off']} slices of {table} do not add up"
        )
    return report


def reload_slices(warehouse: Warehouse, table: str, batch: DataFrame) -> DataFrame:
    """Atomically overwrite the slices in the batch and return the counts for every slice.

    ``batch`` holds records in the format of ``extracts.parse_full_records``. A record outside its
    requested slice is quarantined in ``<table>_strays``; it would otherwise overwrite the whole
    slice it belongs to.
    """
    raw_table = RawTable(warehouse, table)
    extra_columns = further_names(batch)
    existing = warehouse.read(table)
    counts_before = materialize(_count_rows_by_slice(existing, "rows_before"))
    written_paths = raw_table.write_delivered(batch)
    warehouse.replace(
        f"{table}_strays",
        raw_table.read_written(written_paths, UNREQUESTED_PARTITION, extra_columns),
    )

    partition_paths = [
        {
            key: folder
            for key, folder in written_paths.items()
            if key[1] != UNREQUESTED_PARTITION
        }
    ]
    incoming = warehouse.spark.read.schema(
        build_ddl(APPLICATION_PARTITION_KEYS)
    ).parquet(*partition_paths[0].values())
    replaced_partitions = {name for _, name in partition_paths[0]}
    if IRREGULAR_PARTITION in replaced_partitions:
        incoming_keys = (
            raw_table.read_written(written_paths, IRREGULAR_PARTITION, extra_columns)
            .select(*APPLICATION_PARTITION_KEYS)
            .distinct()
        )
        existing_irregular = existing.filter(F.col(SLICE) == IRREGULAR_PARTITION)
        partition_paths.append(
            raw_table.write_regrouped(
                existing_irregular.join(
                    incoming_keys, list(APPLICATION_PARTITION_KEYS), "left_anti"
                )
            )
        )

    reloaded = raw_table.publish(
        partition_paths,
        extra_columns,
        replacing=lambda year, name: name in replaced_partitions,
    )
    denial_count = F.count_if(F.col("action_taken") == str(DENIED)).alias(
        "denials_after"
    )
    counts_after = _count_rows_by_slice(reloaded, "rows_after", denial_count)
    return _outer_join_counts(
        _count_rows_by_slice(incoming, "rows_delivered"), counts_before, counts_after
    ).select(
        *APPLICATION_PARTITION_KEYS,
        (F.col("rows_delivered") > 0).alias("replaced"),
        "rows_before",
        "rows_after",
        "denials_after",
    )


def describe_slices(raw_df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count raw rows, non-null values in extra columns, and staged rows and denials per slice."""
    non_null_count = sum((F.count(name) for name in further_names(raw_df)), F.lit(0))
    raw_counts = _count_rows_by_slice(
        raw_df, "row_count", non_null_count.alias("further_cells")
    )
    staged = filter_decided_purchases(
        raw_df.select(
            *APPLICATION_COLUMNS,
            F.struct(*APPLICATION_PARTITION_KEYS).alias("as_filed"),
        ),
        lookup,
    )
    denial_count = F.count_if("is_denied").alias("staged_denials")
    staged_outcomes = staged.select("as_filed.*", is_denied().alias("is_denied"))
    return _outer_join_counts(
        raw_counts, _count_rows_by_slice(staged_outcomes, "staged_rows", denial_count)
    )


def _count_rows_by_slice(
    df: DataFrame, count_alias: str, *extra_aggs: Column
) -> DataFrame:
    return df.groupBy(*APPLICATION_PARTITION_KEYS).agg(
        F.count("*").alias(count_alias), *extra_aggs
    )


def _outer_join_counts(*counts: DataFrame) -> DataFrame:
    """Combine per-slice counts as a null-safe full outer join, filling missing counts with 0."""
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), counts
    )
    measures = [
        name for name in unioned.columns if name not in APPLICATION_PARTITION_KEYS
    ]
    return unioned.groupBy(*APPLICATION_PARTITION_KEYS).agg(
        *[total(name).alias(name) for name in measures]
    )
