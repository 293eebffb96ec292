"""Streaming jobs that monitor download volume and failures."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.functions.numbers import total
from tractwise.operators.ordering import get_latest_records
from tractwise.sources import extracts
from tractwise.sources.warehouse import Warehouse, get_schema_ddl
from tractwise.streaming.job import BATCH_ID, StreamJob

# A download is considered failed if it has not succeeded within this time.
DOWNLOAD_TIMEOUT = timedelta(minutes=60)

_DAY_COLUMN = "landed_day"
_MICROS_PER_DAY = timedelta(days=1) // timedelta(microseconds=1)


class LandingMonitor(StreamJob):
    """Aggregates downloads, failures and bytes by UTC hour and market in Spark's state store."""

    table = "landing_monitor"
    output_mode = "update"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        window_start = F.window("landed_at", "1 hour")["start"].alias("window_start")
        return stream_df.groupBy(window_start, "request_market").agg(
            F.count("*").alias("landings"),
            F.count_if(~extracts.has_header()).alias("bad_landings"),
            total(F.octet_length("body")).alias("body_bytes"),
            F.max("landed_at").alias("last_landed_at"),
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # A window's count only increases, so the row with the highest count is the latest.
        def get_latest_per_window(df: DataFrame) -> DataFrame:
            return get_latest_records(
                df, ["window_start", "request_market"], ["landings"]
            )

        # Spark commits state only after a batch is fully consumed, so materialize it even on replay.
        self.fold(
            self.table,
            batch_id,
            self.rewrite(f"{self.table}_changes", batch_df),
            get_latest_per_window,
        )


class DownloadAlerts(StreamJob):
    """Keeps the bad landings that no good landing of the same file followed in time.

    A bad landing ``is_open`` until a landing later than its deadline has been seen, and is an
    alert from then on. A good retry withdraws it either way, however late the retry is listed.
    The log of landings is partitioned by day, and a batch reads it only from its own first day on.
    """

    table = "failed_downloads"
    _log = "landing_outcomes"

    def __init__(self, warehouse: Warehouse, timeout: timedelta = DOWNLOAD_TIMEOUT):
        super().__init__(warehouse)
        self.limit = timeout

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        error = extracts.landing_error().alias("fault")
        return stream_df.select("extract_id", "file_name", "landed_at", error)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        warehouse = self.warehouse
        event_micros = F.unix_micros("landed_at")
        tagged_df = batch_df.withColumns(
            {
                BATCH_ID: F.lit(batch_id),
                _DAY_COLUMN: F.floor(event_micros / _MICROS_PER_DAY),
            }
        )
        partition_dirs = warehouse.write_partitions(
            self._log, tagged_df, BATCH_ID, _DAY_COLUMN
        )
        log_df = warehouse.link_partitions(
            self._log,
            partition_dirs,
            get_schema_ddl(tagged_df),
            [BATCH_ID, _DAY_COLUMN],
        )
        batch_log_df = log_df.filter(F.col(BATCH_ID) == batch_id).drop(
            BATCH_ID, _DAY_COLUMN
        )
        previous_max_micros = F.lit(warehouse.notes(self.table).get("newest")).cast(
            "bigint"
        )
        min_micros, max_micros = batch_log_df.agg(
            F.min(event_micros), F.greatest(F.max(event_micros), previous_max_micros)
        ).first()
        # Earlier downloads cannot resolve new failures and were already checked against existing ones.
        first_day = None if min_micros is None else min_micros // _MICROS_PER_DAY
        recent_log_df = log_df.filter(F.col(_DAY_COLUMN) >= first_day)
        is_open = F.unix_micros(F.col("landed_at") + self.limit) >= max_micros

        def get_unresolved_failures(failures_df: DataFrame) -> DataFrame:
            return self._not_retried(failures_df, recent_log_df).withColumn(
                "is_open", is_open
            )

        new_failures_df = batch_log_df.filter(F.col("fault").isNotNull())
        self.fold(
            self.table,
            batch_id,
            new_failures_df,
            get_unresolved_failures,
            newest=max_micros,
        )

    def result(self) -> DataFrame:
        return super().result().filter(~F.col("is_open")).drop("is_open")

    def close(self) -> DataFrame:
        """Mark the end of input, turning all pending failures into alerts."""
        closed_df = self.warehouse.read(self.table).withColumn("is_open", F.lit(False))
        self.warehouse.replace(self.table, closed_df, self.warehouse.notes(self.table))
        return self.result()

    def _not_retried(self, failures_df: DataFrame, log_df: DataFrame) -> DataFrame:
        """The failures with no good landing within the limit, found without pairing landings.

        Time is cut into slots as long as the limit. A wait covers the end of one slot and the
        start of the next, so only a slot's last and first good landing can settle it.
        """
        window_start = F.window("landed_at", f"{self.limit.total_seconds()} seconds")[
            "start"
        ]
        success_bounds_df = (
            log_df.filter(F.col("fault").isNull())
            .groupBy(
                F.col("file_name").alias("retried_file"),
                window_start.alias("retry_slot"),
            )
            .agg(F.min("landed_at").alias("first"), F.max("landed_at").alias("last"))
        )
        same_window = F.col("retry_slot")
        previous_window = F.col("retry_slot") - self.limit
        retry_candidates = [
            F.struct(same_window.alias("wait_slot"), F.col("last").alias("retried_at")),
            F.struct(
                previous_window.alias("wait_slot"), F.col("first").alias("retried_at")
            ),
        ]
        retries_df = success_bounds_df.select(
            "retried_file", F.inline(F.array(*retry_candidates))
        )
        join_conditions = [
            F.col("retried_file") == F.col("file_name"),
            F.col("wait_slot") == F.col("slot"),
            F.col("retried_at").between(
                F.col("landed_at"), F.col("landed_at") + self.limit
            ),
        ]
        return (
            failures_df.withColumn("slot", window_start)
            .join(retries_df, join_conditions, "left_anti")
            .drop("slot")
        )
