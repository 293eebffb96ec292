"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor (2020), "In-database connected component analysis". Each
iteration shrinks any graph by a constant factor. Here each task also computes the components of
its own partition, so if adjacent nodes have close ids, an iteration leaves mostly cross-partition
edges.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.sources.scratch import materialize, materialize_with_metrics

# Limits memory use per task.
MAX_EDGES_PER_BATCH = 1_000_000


def connected_components(
    nodes: DataFrame, edges: DataFrame, max_edges: int = MAX_EDGES_PER_BATCH
) -> DataFrame:
    """Add a ``component`` id to ``nodes``, shared by two nodes if and only if they are connected.

    ``nodes`` has a bigint ``node`` id, and ``edges`` has undirected endpoints ``a`` and ``b``.
    The graph is contracted until at most ``max_edges`` edges remain, which fit in a single task.
    """
    # Star edges preserve connectivity, so converting first avoids materializing a dense graph.
    edges = _find_local_representatives(edges, 0, max_edges).toDF("a", "b")
    mappings = []
    while True:
        edges, metrics = materialize_with_metrics(
            _deduplicate_edges(edges), edges=F.count("*")
        )
        if metrics["edges"] <= max_edges:
            break
        mappings.append(_choose_representatives(edges, len(mappings), max_edges))
        edges = _replace_with_representatives(
            _replace_with_representatives(edges, "a", mappings[-1]), "b", mappings[-1]
        )

    # Compose the mappings in reverse, smallest first, so the full node list is joined only once.
    final_mapping = materialize(
        _find_local_representatives(edges.coalesce(1), len(mappings), max_edges)
    )
    while mappings:
        final_mapping = _replace_with_representatives(
            mappings.pop(), "leader", final_mapping
        )
    return _replace_with_representatives(
        nodes.withColumn("component", F.col("node")), "component", final_mapping
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return normalized.filter(F.col("a") != F.col("b")).distinct()


def _choose_representatives(edges: DataFrame, seed: int, max_edges: int) -> DataFrame:
    """Map each node to the lowest-hash node that any task finds connected to it."""
    candidates = _find_local_representatives(edges.orderBy("a", "b"), seed, max_edges)
    representative = F.min_by("leader", F.xxhash64(F.lit(seed), "leader"))
    return materialize(candidates.groupBy("node").agg(representative.alias("leader")))


def _find_local_representatives(
    edges: DataFrame, seed: int, max_edges: int
) -> DataFrame:
    """Map each ``node`` to its component's representative (``leader``) within each edge chunk."""

    # Nested so they are serialized with the task and executors don't need this package installed.
    def read_chunk(batches: Iterator[pa.RecordBatch]) -> list[pa.RecordBatch]:
        chunk, num_rows = [], 0
        while num_rows < max_edges and (batch := next(batches, None)) is not None:
            chunk.append(batch)
            num_rows += batch.num_rows
        return chunk

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := read_chunk(batches):
            columns = np.array(
                [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
            )
            nodes, first_index, endpoints = np.unique(
                columns[:2], return_index=True, return_inverse=True
            )
            hash_order = np.argsort(columns[2:].ravel()[first_index])
            nodes = nodes[hash_order]
            endpoints = np.argsort(hash_order)[endpoints.reshape(2, -1)]
            parent = np.arange(len(nodes))
            while (endpoints[0] != endpoints[1]).any():
                np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
                while (parent != parent[parent]).any():
                    parent = parent[parent]
                endpoints = parent[endpoints]
            yield pa.record_batch({"node": nodes, "leader": nodes[parent]})

    hashed = edges.select(
        "a", "b", F.xxhash64(F.lit(seed), "a"), F.xxhash64(F.lit(seed), "b")
    )
    return hashed.mapInArrow(union_find, "node bigint, leader bigint")


def _replace_with_representatives(
    df: DataFrame, column: str, mapping: DataFrame
) -> DataFrame:
    """Replace the node ids in ``column`` with their representatives, keeping unmapped ids."""
    lookup = mapping.select(F.col("node").alias(column), F.col("leader").alias("_next"))
    joined = df.join(lookup, column, "left")
    return joined.withColumn(column, F.coalesce("_next", column)).drop("_next")
