"""Materialize intermediate results in the cluster's shared checkpoint directory.

Results are written as Parquet rather than cached, so they survive executor loss and Spark plans
downstream steps from their actual size instead of an estimate.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tractwise.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tractwise-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession) -> str:
    """Return a unique scratch directory path and register it for cleanup."""
    scratch_dir = f"{get_checkpoint_dir(spark)}/tractwise-{uuid.uuid4().hex}"

    def delete_scratch_dir() -> None:
        fs, path = filesystem.resolve_path(spark, scratch_dir)
        fs.delete(path, True)

    register_cleanup(delete_scratch_dir)
    return scratch_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, truncating its lineage."""
    scratch_dir = new_folder(df.sparkSession)
    df.write.parquet(scratch_dir)
    return df.sparkSession.read.schema(df.schema).parquet(scratch_dir)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and compute the named aggregate metrics during the same write."""
    observation = Observation()
    aggregates = [aggregate.alias(name) for name, aggregate in metrics.items()]
    return materialize(df.observe(observation, *aggregates)), observation.get


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories and temporary warehouses created in the block.

    DataFrames that read from them must be consumed or saved inside the block.
    """
    with ExitStack() as scope:
        scope.callback(_current_scope.reset, _current_scope.set(scope))
        yield


def register_cleanup(callback: Callable[[], Any]) -> None:
    """Register a callback to run when this thread's innermost ``scratch_scope``, if any, exits."""
    if scope := _current_scope.get():
        scope.callback(callback)
