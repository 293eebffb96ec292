"""Find and repair (year, market) partitions of the raw table that were appended twice.

Applications have no primary key, and two distinct ones can be identical in every column. A
partition is therefore deduplicated only if most of its rows are duplicates, and then only half of
the copies are removed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.functions.numbers import total
from tractwise.functions.text import fingerprint
from tractwise.operators.joins import broadcast_if_small, join_null_safe
from tractwise.operators.reshaping import repeat_rows
from tractwise.plans.ingest.raw_table import further_names
from tractwise.schemas import APPLICATION_COLUMNS, APPLICATION_PARTITION_KEYS
from tractwise.sources.scratch import materialize
from tractwise.sources.warehouse import Warehouse

REPAIRED_APPLICATIONS_TABLE = "repaired_applications"
# In a partition with fewer rows than this, duplicates may be coincidental.
MIN_SUSPECT_ROWS = 10


def find_double_loads(raw: DataFrame) -> DataFrame:
    """Count total, distinct and duplicate rows per partition, and flag suspected double loads."""
    record_counts = raw.groupBy(
        *APPLICATION_PARTITION_KEYS, fingerprint(F.array(*APPLICATION_COLUMNS))
    ).count()
    row_count = F.col("row_count")
    duplicate_count = F.col("repeated_rows")
    return (
        record_counts.groupBy(*APPLICATION_PARTITION_KEYS)
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            total("count", F.col("count") > 1).alias("repeated_rows"),
        )
        .withColumn(
            "is_suspect",
            (row_count >= MIN_SUSPECT_ROWS) & (duplicate_count * 2 > row_count),
        )
    )


def deduplicate_double_loads(raw: DataFrame, partitions: DataFrame) -> DataFrame:
    """Keep half, rounded up, of each group of identical rows in the given partitions.

    Only those partitions are shuffled; all other rows pass through unchanged.
    """
    columns = [*APPLICATION_COLUMNS, *further_names(raw)]
    raw = raw.select(*columns)
    partitions = broadcast_if_small(partitions.select(*APPLICATION_PARTITION_KEYS))
    halved_counts = (
        join_null_safe(raw, partitions, APPLICATION_PARTITION_KEYS, "left_semi")
        .groupBy(*columns)
        .agg(F.ceil(F.count("*") / 2).alias("copies"))
    )
    unaffected = join_null_safe(
        raw, partitions, APPLICATION_PARTITION_KEYS, "left_anti"
    )
    return unaffected.union(repeat_rows(halved_counts, "copies").drop("copy_number"))


def repair_double_loads(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Write a repaired copy of the raw table and return the audit with post-repair row counts."""
    audit = materialize(find_double_loads(raw))
    repaired = warehouse.replace(
        REPAIRED_APPLICATIONS_TABLE,
        deduplicate_double_loads(raw, audit.filter("is_suspect")),
    )
    repaired_counts = repaired.groupBy(*APPLICATION_PARTITION_KEYS).agg(
        F.count("*").alias("rows_after_repair")
    )
    return join_null_safe(audit, repaired_counts, APPLICATION_PARTITION_KEYS)
