"""Streaming jobs for application files, where a newer valid extract replaces a file's rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.functions import with_pushdown_barrier
from tractwise.operators.joins import broadcast_if_small, anti_join_ids
from tractwise.plans.ingest.applications import QUARANTINE_SCHEMA, classify_lines
from tractwise.plans.marts import denials
from tractwise.plans.marts.staging import (
    STAGING_INPUT_COLUMNS,
    filter_decided_purchases,
)
from tractwise.schemas import APPLICATION_COLUMNS, build_ddl
from tractwise.sources import extracts
from tractwise.sources.warehouse import Warehouse
from tractwise.streaming.job import BATCH_ID, StreamJob

_BUCKET_COLUMN = "bucket"
# Reserved bucket for a batch's quarantined rows.
_QUARANTINE_BUCKET = -1
_QUARANTINE_SCHEMA = f"{QUARANTINE_SCHEMA}, {BATCH_ID} int"
_RECORD_SCHEMA = (
    f"extract_id bigint, request_year int, file_name string, {build_ddl(APPLICATION_COLUMNS)}, "
    f"{extracts.EXTRA_COLUMNS} map<string,string>, {BATCH_ID} int, {_BUCKET_COLUMN} int"
)


class _FileStream(StreamJob):
    """Base job that tracks each file's current extract and the extract it superseded."""

    def admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Update the file state table and return the rows whose current extract is from this batch.

        Idempotent: replaying a batch returns the same rows.
        """
        extract_version = F.struct(*extracts.LANDING_ORDER_COLUMNS, BATCH_ID)

        def get_latest_per_file(df: DataFrame) -> DataFrame:
            previous_version = F.max(
                F.when(F.col(BATCH_ID) < batch_id, extract_version)
            ).alias("replaced")
            files_df = df.groupBy("file_name").agg(
                F.max(extract_version).alias("newest"), previous_version
            )
            return files_df.select("file_name", "newest.*", "replaced")

        valid_extracts_df = batch_df.filter(extracts.has_header()).select(
            "file_name",
            *extracts.LANDING_ORDER_COLUMNS,
            F.lit(batch_id).alias(BATCH_ID),
        )
        file_state_df = self.fold(
            f"{self.table}_files", batch_id, valid_extracts_df, get_latest_per_file
        )
        return file_state_df.filter(F.col(BATCH_ID) == batch_id)


class ApplicationStream(_FileStream):
    """Incrementally maintains the raw application table.

    The table is partitioned by batch ID and by a hash ``bucket`` of the file name. Replacing a file
    therefore rewrites only one of its original batch's ``buckets`` partitions. All partition
    changes are committed atomically. ``buckets`` must not change for the lifetime of the table.
    """

    table = "streamed_applications"
    quarantine = "streamed_application_quarantine"

    def __init__(self, warehouse: Warehouse, buckets: int = 32):
        super().__init__(warehouse)
        self.bucket = F.pmod(F.hash("file_name"), F.lit(buckets))

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        warehouse = self.warehouse
        batch_key = str(batch_id)
        accepted_df = self.admit(batch_df, batch_id)
        partition_dirs = warehouse.write_partitions(
            self.table, self._parse(batch_df, accepted_df), _BUCKET_COLUMN
        )
        quarantine_dirs = (
            {(batch_key,): partition_dirs.pop((str(_QUARANTINE_BUCKET),))}
            if (str(_QUARANTINE_BUCKET),) in partition_dirs
            else {}
        )
        warehouse.link_partitions(
            self.quarantine, quarantine_dirs, _QUARANTINE_SCHEMA, [BATCH_ID]
        )

        partition_dirs = {
            (batch_key, bucket): path for (bucket,), path in partition_dirs.items()
        }
        superseded_df = accepted_df.filter("replaced IS NOT NULL").select(
            "replaced.*", "file_name"
        )
        affected_partitions = superseded_df.agg(
            F.collect_set(F.concat_ws("/", BATCH_ID, self.bucket))
        ).first()[0]
        if affected_partitions:
            partition_key = F.concat_ws("/", BATCH_ID, _BUCKET_COLUMN)
            affected_df = warehouse.read(self.table).filter(
                partition_key.isin(affected_partitions)
            )
            retained_df = anti_join_ids(affected_df, superseded_df, "extract_id")
            partition_dirs |= warehouse.write_partitions(
                self.table, retained_df, BATCH_ID, _BUCKET_COLUMN
            )
        warehouse.link_partitions(
            self.table,
            partition_dirs,
            _RECORD_SCHEMA,
            [BATCH_ID, _BUCKET_COLUMN],
            drop=lambda *values: "/".join(values) in affected_partitions,
        )

    def result(self) -> DataFrame:
        return super().result().drop(_BUCKET_COLUMN)

    def _parse(self, batch_df: DataFrame, accepted_df: DataFrame) -> DataFrame:
        """Bucket records from accepted extracts and errors from all extracts in a single pass."""
        accepted_flags_df = broadcast_if_small(
            accepted_df.select("extract_id", F.lit(True).alias("counts"))
        )
        lines_df = extracts.explode_landing_lines(
            batch_df.join(accepted_flags_df, "extract_id", "left")
        )
        filtered_df = lines_df.filter(
            F.col("fault").isNotNull() | (F.col("counts") & extracts.is_valid_record())
        )
        bucket = F.when(F.col("kind") == "record", self.bucket).otherwise(
            _QUARANTINE_BUCKET
        )
        return (
            classify_lines(filtered_df)
            .withColumn(_BUCKET_COLUMN, bucket)
            .drop("kind", "request_market")
        )


class DenialStream(_FileStream):
    """Incrementally maintains the denial mart without storing individual applications.

    Counts are stored per extract and tract so that they can be subtracted when the extract is
    superseded.
    """

    table = "streamed_tract_denials"
    _landing_counts = "streamed_landing_counts"
    _tract_counts = "streamed_tract_counts"

    def __init__(self, warehouse: Warehouse, lookup: DataFrame):
        super().__init__(warehouse)
        self.lookup = lookup

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        accepted_df = self.admit(batch_df, batch_id)
        extracts_df = batch_df.join(accepted_df, "extract_id", "left_semi")
        input_struct = with_pushdown_barrier(
            F.struct("extract_id", *STAGING_INPUT_COLUMNS)
        ).alias("inputs")
        records_df = (
            extracts.read_records(extracts_df, ["extract_id"])
            .select(input_struct)
            .select("inputs.*")
        )
        group_keys = ["extract_id", *denials.TRACT_KEYS]
        counts_df = denials.count_outcomes(
            filter_decided_purchases(records_df, self.lookup), group_keys
        )
        history_df = self.store_batch(self._landing_counts, batch_id, counts_df)

        superseded_df, affected_batch_ids = _get_superseded_landings(accepted_df)
        added_df = history_df.filter(F.col(BATCH_ID) == batch_id)
        affected_df = history_df.filter(F.col(BATCH_ID).isin(affected_batch_ids))
        retracted_df = affected_df.join(superseded_df, "extract_id", "left_semi")
        changes_df = added_df.unionByName(denials.negate_counts(retracted_df))
        totals_df = self.fold(
            self._tract_counts, batch_id, changes_df, denials.merge_counts
        )
        self.rewrite(self.table, denials.build_mart_from_counts(totals_df))


def _get_superseded_landings(accepted_df: DataFrame) -> tuple[DataFrame, list[int]]:
    """Return the superseded extract IDs and the IDs of the batches they arrived in."""
    superseded_df = accepted_df.filter(F.col("replaced").isNotNull()).select(
        "replaced.*"
    )
    return (
        superseded_df.select("extract_id"),
        superseded_df.agg(F.collect_set(BATCH_ID)).first()[0],
    )
