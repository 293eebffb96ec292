"""Shared stream readers and the base class for jobs with exactly-once micro-batch processing.

No job uses a watermark, because downloads can be listed days late and none may be dropped.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tractwise.schemas import INPUT_SCHEMAS
from tractwise.sources.scratch import new_folder
from tractwise.sources.warehouse import Warehouse

BATCH_ID = "batch_id"
DEFAULT_REPLAY_BATCHES = 3
# When a table is rewritten every batch, readers have this many batches before their version expires.
RETAINED_VERSIONS = 4
# Each row holds an entire download, so cap the rows per file to spread a batch across many tasks.
_REPLAY_ROWS_PER_FILE = 500


def read_input_stream(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from a directory using the given input table's schema."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(input_dir)


def replay_as_stream(
    spark: SparkSession, path: str, table: str, batches: int = DEFAULT_REPLAY_BATCHES
) -> DataFrame:
    """Replay an archived input table in roughly ``batches`` micro-batches for a backfill.

    A table with enough files is streamed in place; otherwise it is first split into smaller files.
    """
    reader = spark.read.schema(INPUT_SCHEMAS[table])
    archive_df = reader.parquet(path)
    if len(archive_df.inputFiles()) < max(batches, 2):
        path = new_folder(spark)
        rows_per_file = min(
            math.ceil(archive_df.count() / batches), _REPLAY_ROWS_PER_FILE
        )
        archive_df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    file_count = len(reader.parquet(path).inputFiles())
    return read_input_stream(spark, path, table, math.ceil(file_count / batches))


class StreamJob(ABC):
    """Base class for resumable jobs that store their checkpoint and tables in one warehouse.

    After a failure, Spark replays the uncommitted batch. Every write in ``apply_batch`` must
    therefore be idempotent: either a ``fold`` or an overwrite of that batch's own partition.
    """

    source = "application_extracts"
    table: str
    output_mode = "append"

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations before micro-batches are passed to ``apply_batch``."""
        return stream_df

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    def result(self) -> DataFrame:
        """Return the current rows of the job's output table."""
        return self.warehouse.read(self.table).drop(BATCH_ID)

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. '5 minutes') or with ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation", f"{self.warehouse.root}/_streams/{self.table}"
            )
            .foreachBatch(self.apply_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process everything that has arrived since the last run, and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def store_batch(self, table: str, batch_id: int, df: DataFrame) -> DataFrame:
        """Overwrite this batch's partition with ``df`` and return the full table."""
        tagged_df = df.withColumn(BATCH_ID, F.lit(batch_id))
        return self.warehouse.replace_partitions(table, tagged_df, BATCH_ID)

    def fold(
        self,
        table: str,
        batch_id: int,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        **notes,
    ) -> DataFrame:
        """Overwrite a table with ``merge_fn`` applied to its existing and new rows, once per batch."""
        last_batch_id = self.warehouse.notes(table).get(BATCH_ID)
        if last_batch_id is not None:
            existing_df = self.warehouse.read(table)
            if last_batch_id == batch_id:
                return existing_df
            if last_batch_id > batch_id:
                raise RuntimeError(
                    f"table {table} is ahead of the stream's saved progress"
                )
            updates_df = existing_df.unionByName(updates_df, allowMissingColumns=True)
        return self.rewrite(
            table, merge_fn(updates_df), notes={BATCH_ID: batch_id, **notes}
        )

    def rewrite(
        self, table: str, df: DataFrame, notes: dict | None = None
    ) -> DataFrame:
        """Overwrite a table and expire all but this run's last ``RETAINED_VERSIONS`` versions."""
        stored_df = self.warehouse.replace(table, df, notes)
        self.warehouse.expire(table, RETAINED_VERSIONS)
        return stored_df
