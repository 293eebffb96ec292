"""SparkSession configuration and a helper for running Spark jobs concurrently.

The library works with any session; none of these settings affect results.
"""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even at the cost of an extra shuffle: a single lender or tract can
    # account for a large share of rows.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Loads write only a few partitions; concurrent writers avoid sorting the wide rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Listing about 100 partition directories is faster on the driver than in a distributed job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Sketches are small, so a task can buffer many before falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # The JIT does not compile longer methods, so whole-stage codegen slows down wide projections.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Iterations and micro-batches repeat their plans; these two settings allow compiled code reuse.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("tractwise")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SPARK_CONF, **(settings or {})}).getOrCreate()


def run_concurrently(spark: SparkSession, func: Callable, items: Sequence) -> list:
    """Apply ``func`` to each item, running their Spark jobs concurrently.

    Results are returned in input order. Uses one thread per item, so keep ``items`` small.
    """
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
