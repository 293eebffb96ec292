"""Partition layout of the raw application table, shared by loads, appends and reloads.

A load replaces a request year, while a reload replaces a *slice*: the records with a given
activity year and market code. The table is therefore partitioned by both, and by ``part``, which
identifies the write that produced the rows. Every change adds and drops partitions in one step,
without modifying existing data files.

All source columns are strings. The schema evolves as files introduce new columns, which are read
as null from files that lack them.
"""

import hashlib
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.errors import DataQualityError
from tractwise.schemas import (
    APPLICATION_COLUMNS,
    RAW_APPLICATIONS,
    APPLICATION_PARTITION_KEYS,
    build_ddl,
)
from tractwise.sources.warehouse import MAX_OPEN_PARTITIONS, Warehouse

YEAR = "request_year"
SLICE = "slice"
PART = "part"
# Missing or malformed slice keys share one partition, so bad data cannot inflate the partition count.
IRREGULAR_PARTITION = "irregular"
# Staging partition for records outside the slice that their file was requested for.
UNREQUESTED_PARTITION = "stray"

# Maps (request year, slice) to the directory that holds its records.
PartitionPaths = Mapping[tuple[str, str], str]


def slice_partition() -> Column:
    """Return a record's slice partition value, derived from its activity year and market code."""
    key = F.concat("activity_year", F.lit("-"), "derived_msa_md")
    return F.when(key.rlike(r"\A[0-9]{4}-[0-9]{5}\z"), key).otherwise(
        IRREGULAR_PARTITION
    )


def requested_slice_partition() -> Column:
    """Return ``slice_partition`` if the record's slice was requested, else ``UNREQUESTED_PARTITION``.

    Partitioning a write by this value needs no shuffle, and each task opens few files regardless
    of how many slices its unrequested records span.
    """
    requested_key = F.struct(F.col(YEAR).cast("string"), "request_market")
    return F.when(
        F.struct(*APPLICATION_PARTITION_KEYS) == requested_key, slice_partition()
    ).otherwise(UNREQUESTED_PARTITION)


def further_names(records: DataFrame) -> list[str]:
    """Validate the schema and return the names of any extra source columns.

    All standard columns must be present and in order, and every source column must be a string.
    """
    metadata_columns = (YEAR, SLICE, PART, "request_market", "file_name")
    source_types = {
        name: dtype for name, dtype in records.dtypes if name not in metadata_columns
    }
    standard_columns = tuple(
        name for name in source_types if name in APPLICATION_COLUMNS
    )
    if standard_columns != APPLICATION_COLUMNS or set(source_types.values()) != {
        "string"
    }:
        raise DataQualityError(
            f"raw applications cannot have the columns {source_types}"
        )
    return [name for name in source_types if name not in APPLICATION_COLUMNS]


class RawTable:
    """Stages records in the raw table's partition layout and publishes them to the table."""

    def __init__(self, warehouse: Warehouse, name: str = RAW_APPLICATIONS):
        self.warehouse = warehouse
        self.name = name

    def write_delivered(self, records: DataFrame) -> PartitionPaths:
        """Write records partitioned by request year and ``requested_slice_partition``."""
        keyed_df = records.withColumn(SLICE, requested_slice_partition())
        return self.warehouse.write_partitions(self.name, keyed_df, YEAR, SLICE)

    def write_regrouped(self, records: DataFrame) -> PartitionPaths:
        """Rebalance records and write them partitioned by request year and ``slice_partition``.

        Without a request year column, records use their slice's year, or 0 if it is irregular.
        """
        keyed_df = _with_slice_partition(records).hint("rebalance", YEAR, SLICE)
        return self.warehouse.write_partitions(self.name, keyed_df, YEAR, SLICE)

    def write_whole(self, records: DataFrame) -> list[PartitionPaths]:
        """Write a full table like ``write_regrouped``, but without shuffling its largest slices.

        Each task writes its own rows of the largest slices directly. Rebalancing the rest limits
        the open files per task and avoids one small file per task in each small slice. ``records``
        is scanned once for its partition keys and at most twice in full.
        """
        keyed_df = _with_slice_partition(records)
        partition_key = F.concat_ws("/", YEAR, SLICE)
        partition_sizes = (
            keyed_df.groupBy(partition_key.alias("folder"))
            .count()
            .orderBy(F.desc("count"), "folder")
        )
        largest_keys = [
            row.folder for row in partition_sizes.take(MAX_OPEN_PARTITIONS + 1)
        ]
        is_large = partition_key.isin(largest_keys[:MAX_OPEN_PARTITIONS])
        parts = [
            self.warehouse.write_few_partitions(
                self.name, keyed_df.filter(is_large), YEAR, SLICE
            )
        ]
        if len(largest_keys) > MAX_OPEN_PARTITIONS:
            parts.append(self.write_regrouped(keyed_df.filter(~is_large)))
        return parts

    def with_strays_regrouped(
        self, staged_paths: PartitionPaths, extra_columns: Sequence[str]
    ) -> list[PartitionPaths]:
        """Repartition ``UNREQUESTED_PARTITION`` records by slice and return all parts to publish."""
        requested_paths = {
            key: path
            for key, path in staged_paths.items()
            if key[1] != UNREQUESTED_PARTITION
        }
        if len(requested_paths) == len(staged_paths):
            return [requested_paths]
        return [
            requested_paths,
            self.write_regrouped(
                self.read_written(staged_paths, UNREQUESTED_PARTITION, extra_columns)
            ),
        ]

    def read_written(
        self, staged_paths: PartitionPaths, name: str, extra_columns: Sequence[str]
    ) -> DataFrame:
        """Read the staged records of slice ``name`` across all request years."""
        schema = build_ddl(
            ["request_market", "file_name", *APPLICATION_COLUMNS, *extra_columns]
        )
        reader = self.warehouse.spark.read.schema(schema)
        records = reader.parquet().withColumn(YEAR, F.lit(0))
        for (year, slice_key), path in staged_paths.items():
            if slice_key == name:
                records = records.union(
                    reader.parquet(path).withColumn(YEAR, F.lit(int(year)))
                )
        return records

    def publish(
        self,
        parts: Iterable[PartitionPaths],
        extra_columns: Sequence[str] = (),
        replacing: Callable[[str, str], bool] = lambda year, name: False,
    ) -> DataFrame:
        """Add the staged partitions and drop existing ones whose year and slice match ``replacing``."""
        warehouse = self.warehouse
        existing_extra_columns = (
            further_names(warehouse.read(self.name))
            if warehouse.exists(self.name)
            else []
        )
        string_columns = dict.fromkeys(
            ["file_name", *APPLICATION_COLUMNS, *existing_extra_columns, *extra_columns]
        )
        partition_paths = {
            (*key, hashlib.sha256(path.encode()).hexdigest()[:16]): path
            for part in parts
            for key, path in part.items()
        }
        return warehouse.link_partitions(
            self.name,
            partition_paths,
            f"{build_ddl(string_columns)}, {YEAR} int, {build_ddl([SLICE, PART])}",
            [YEAR, SLICE, PART],
            drop=lambda year, name, part: replacing(year, name),
        )


def _with_slice_partition(records: DataFrame) -> DataFrame:
    if YEAR not in records.columns:
        year = F.left(slice_partition(), F.lit(4)).try_cast("int")
        records = records.withColumn(YEAR, F.coalesce(year, F.lit(0)))
    return records.drop(PART).withColumn(SLICE, slice_partition())
