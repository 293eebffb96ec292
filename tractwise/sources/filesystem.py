"""Helpers for small control files on the cluster's Hadoop-compatible file system.

These handle only markers and version records; data is read and written by Spark.
"""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    # Dotted attribute access would cost a JVM call and a classpath lookup per name segment.
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI, so the catalog and Spark's readers resolve the same path."""
    fs, path = resolve_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = resolve_path(spark, location)
    return fs.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    fs, path = resolve_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def list_partition_dirs(
    spark: SparkSession, folder: str, *columns: str
) -> dict[tuple, str]:
    """Return the leaf ``column=value`` partition directories, keyed by partition values."""
    partition_dirs = {(): folder}
    for column in columns:
        prefix = f"{column}="
        partition_dirs = {
            (*values, name.removeprefix(prefix)): f"{parent}/{name}"
            for values, parent in partition_dirs.items()
            for name in list_names(spark, parent)
            if name.startswith(prefix)
        }
    return partition_dirs


def read_json(spark: SparkSession, location: str) -> Any:
    """Read and parse a JSON control file."""
    fs, path = resolve_path(spark, location)
    stream = fs.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, location: str, value: Any) -> None:
    """Atomically create a JSON control file, failing if it already exists."""
    fs, path = resolve_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(value).encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(f"{location} was written by another run")
