"""Enable concurrent output file writers so that partitioned writes can avoid a sort."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# An open CSV file costs a task only a small buffer. Parquet writes must stay well below this.
MAX_OPEN_FILES = 128
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Per-session stack with one entry per active write. The first entry is the limit to restore.
_previous_limits: dict[SparkSession, list[str]] = {}
_limits_lock = Lock()


@contextmanager
def raised_open_file_limit(spark: SparkSession) -> Iterator[int]:
    """Raise and yield the per-task open file limit; restore it once all concurrent writes end."""
    with _limits_lock:
        previous_limit = spark.conf.get(_OPEN_FILES_SETTING)
        spark.conf.set(_OPEN_FILES_SETTING, MAX_OPEN_FILES)
        _previous_limits.setdefault(spark, []).append(previous_limit)
    try:
        yield int(spark.conf.get(_OPEN_FILES_SETTING))
    finally:
        with _limits_lock:
            previous_limit = _previous_limits[spark].pop()
            if not _previous_limits[spark]:
                del _previous_limits[spark]
                spark.conf.set(_OPEN_FILES_SETTING, previous_limit)
