"""Helpers for unpivoting columns and expanding counts into rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_COPIES_PER_CHUNK = 100_000


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions before a step that multiplies the row count.

    The explicit count stops adaptive execution from coalescing partitions that are about to grow.
    """
    return df.repartition(get_shuffle_partitions(df), *keys)


def value_counts(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the ``count`` of each ``value`` per group and ``column_name``, in a single pass."""
    unpivoted = df.select(
        *keys, F.posexplode(F.array(*columns)).alias("_column", "value")
    )
    name = F.get(F.lit(list(columns)), "_column").alias("column_name")
    return (
        unpivoted.groupBy(*keys, "_column", "value")
        .count()
        .select(*keys, name, "value", "count")
    )


def repeat_rows(
    df: DataFrame, count_col: str, chunk: int = _COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row ``count_col`` times, replacing that column with a 1-based ``copy_number``.

    Rows with more than ``chunk`` copies are split into chunks that are expanded in parallel.
    ``df`` is read twice.
    """
    count, start = F.col(count_col), F.col("_first")
    chunk_starts = F.explode(F.sequence(F.lit(1), count, F.lit(chunk)))
    chunked = repartition_for_fanout(
        df.filter(count > chunk).withColumn("_first", chunk_starts)
    )
    unchunked = df.filter(count.between(1, chunk)).withColumn("_first", F.lit(1))
    copy_numbers = F.explode(F.sequence(start, F.least(start + (chunk - 1), count)))
    return (
        unchunked.unionByName(chunked)
        .withColumn("copy_number", copy_numbers)
        .drop("_first", count_col)
    )
