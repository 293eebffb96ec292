"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

The index is an R-tree of count vectors, following Zhang et al. (2020), "A transformation-based
framework for KNN set similarity search". Shingles are hashed into groups, and each set is mapped to
a point whose coordinates are its shingle counts per group. The sum of the element-wise minima of
two points is an upper bound on the overlap of their sets. Applied to the upper corners of two
bounding boxes, the same bound holds for any two sets inside them. The tree is self-joined top-down,
and the remaining candidate pairs are verified against their actual shingles.

Bounding boxes alone prune unrelated long texts poorly, so each point has a leading coordinate, its
*cell*, which acts as a blocking key. Prefix filtering (Chaudhuri, Ganti and Kaushik, 2006)
guarantees that linked sets are in the same cell. A second coordinate, *slack*, gives a lower bound
on the overlap, so that large clusters of near-duplicates are linked per box instead of per pair.
No step caps or samples the data. Shingles are compared as 64-bit hashes.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractwise.llm.batches import (
    WordBatch,
    to_list_array,
    map_text_batches,
    lengths_to_offsets,
    reduce_windows,
)
from tractwise.llm.corpus import checkpoint_result, join_texts_sparse, select_texts
from tractwise.operators.components import connected_components
from tractwise.operators.joins import (
    salted_join_summary,
    prefilter_by_bloom_filter,
    tiled_join,
)
from tractwise.operators.ordering import with_running_totals, with_range_blocks
from tractwise.operators.reshaping import repartition_for_fanout
from tractwise.sources.scratch import materialize, materialize_with_metrics

# Together with the limit on points per leaf, this bounds the memory needed to verify a leaf pair.
_MAX_LEAF_SHINGLES = 1 << 18
_SHINGLES_PER_PRODUCT = 2048
# Low enough that its sum with any other set's slack is negative.
_SLACK_SENTINEL = -(1 << 60)
_LINKS_SCHEMA = pa.schema(
    [("set_id", pa.int64()), ("linked_to", pa.int64()), ("links", pa.int64())]
)


@checkpoint_result
def jaccard_classes(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 75,
    groups: int = 64,
    leaf_points: int = 1024,
    fan_out: int = 32,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components by Jaccard similarity.

    A document's shingle set holds its distinct n-grams of ``shingle_words`` words, with A-Z
    lowercased. A shorter text is a single shingle; a null or blank text has no shingles and no
    links. Two documents are linked if their Jaccard similarity is at least ``min_percent`` percent.
    ``groups``, ``leaf_points`` and ``fan_out`` tune the index and never affect the result. Texts
    are never truncated; see ``corpus`` for how other edge cases are handled.

    Returns one row per document with ``n_shingles``, ``component_id`` (the smallest id in its
    component) and ``n_links`` (the number of other documents it is directly linked to).
    """
    if not 0 < min_percent <= 100 or fan_out < 2:
        raise ValueError(
            "min_percent must be between 1 and 100, and fan_out at least 2"
        )
    texts = select_texts(documents)
    sketch_fn = partial(_compute_sketches, width=shingle_words, percent=min_percent)
    sketches = materialize(
        map_text_batches(
            texts,
            sketch_fn,
            "doc_id bigint, n_shingles bigint, digest binary, probe array<bigint>",
        )
    )
    # Deduplicate identical shingle sets so each is searched once, keyed by its smallest doc_id.
    distinct_sets = materialize(
        sketches.groupBy("digest", "n_shingles").agg(
            F.min("doc_id").alias("set_id"), F.count("*").alias("copies")
        )
    )
    sets = materialize(
        map_text_batches(
            join_texts_sparse(
                texts, _filter_candidate_sets(distinct_sets, sketches, min_percent)
            ),
            partial(_compute_set_features, width=shingle_words, groups=groups),
            "set_id bigint, copies bigint, size bigint, counts array<int>, shingles array<bigint>",
        )
    )
    packed_size = F.greatest("size", F.lit(_MAX_LEAF_SHINGLES // leaf_points))
    with_cells = sets.drop("shingles").join(_assign_cells(sets, min_percent), "set_id")
    points = _pack_leaves(
        _with_slack(with_cells.withColumn("room", packed_size), sets, min_percent)
    )
    levels = _build_tree(points, groups, fan_out)
    box_pairs = _self_join_tree(levels, min_percent)
    verified = _verify(box_pairs[-1].filter("not certain"), points, sets, min_percent)
    links = materialize(
        verified.unionByName(_expand_certain_links(levels, box_pairs, points))
    )
    return _label_documents(sketches, distinct_sets, links)


def _filter_candidate_sets(
    distinct_sets: DataFrame, sketches: DataFrame, percent: int
) -> DataFrame:
    """Drop sets that are empty or have too many corpus-unique shingles to reach the threshold.

    Probing a fixed hash range rules out most documents and avoids shuffling the other shingles.
    """
    unique_counts = (
        sketches.select("doc_id", F.explode("probe").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("doc_id").alias("set_id"))
        .filter(F.col("holders") == 1)
        .groupBy("set_id")
        .agg(F.count("*").alias("private"))
    )
    size = F.col("n_shingles")
    max_overlap = size - F.coalesce("private", F.lit(0))
    return (
        distinct_sets.join(unique_counts, "set_id", "left")
        .filter((size > 0) & (100 * max_overlap >= percent * size))
        .select(F.col("set_id").alias("doc_id"), "copies")
    )


def _assign_cells(sets: DataFrame, percent: int) -> DataFrame:
    """Assign a ``cell`` to each set that may have a link. Linked sets always get the same cell.

    Uses prefix filtering: with shingles ordered from rare to common, two linked sets must share a
    shingle in their prefixes, whose lengths follow from the required overlap. Each set gets an edge
    to the smallest ``set_id`` containing that shingle, which avoids enumerating pairs.
    """
    postings = sets.select("set_id", "size", F.explode("shingles").alias("shingle"))
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("set_id").alias("first_holder"))
        .filter(F.col("holders") > 1)
    )
    by_freq_desc = Window.partitionBy("set_id").orderBy(
        F.desc("holders"), F.desc("first_holder")
    )
    edges = materialize(
        salted_join_summary(
            postings, shared_shingles, ["shingle"], "holders", ["set_id"], "inner"
        )
        .groupBy("set_id", "size", "holders", "first_holder")
        .count()
        .withColumn("from_here_on", F.sum("count").over(by_freq_desc))
        .filter(100 * F.col("from_here_on") >= percent * F.col("size"))
        .select(F.col("set_id").alias("a"), F.col("first_holder").alias("b"))
    )
    cells = connected_components(
        edges.select(F.col("a").alias("node")).distinct(), edges
    )
    return cells.select(F.col("node").alias("set_id"), F.col("component").alias("cell"))


def _with_slack(points: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Add a ``slack`` column. Two sets in one cell are linked if their slacks sum to at least 0.

    For a cell too large for one leaf, the *core* is the shingles found in more than half of its
    sets, so it is smaller than twice their mean size. Two sets containing ``a`` and ``b`` of the
    ``c`` core shingles overlap by at least ``a + b - c``. The slack is one set's term in the
    threshold test on that lower bound.
    """
    points = materialize(points)
    large_cells = (
        points.groupBy("cell")
        .agg(F.count("*").alias("sets"), F.sum("room").alias("room"))
        .filter(F.col("room") > _MAX_LEAF_SHINGLES)
    )
    member_ids = materialize(
        salted_join_summary(
            points.select("set_id", "cell"),
            large_cells,
            ["cell"],
            "sets",
            ["set_id"],
            "inner",
        )
    )
    members = prefilter_by_bloom_filter(sets, member_ids, "set_id").join(
        member_ids, "set_id"
    )
    cores = (
        members.select("cell", "sets", F.explode("shingles").alias("shingle"))
        .groupBy("cell", "sets", "shingle")
        .count()
        .filter(2 * F.col("count") > F.col("sets"))
        .groupBy("cell", "sets")
        .agg(F.collect_list("shingle").alias("core"), F.count("*").alias("core_size"))
    )
    core_overlap = F.size(F.array_intersect("shingles", "core")).cast("bigint")
    slack = (100 + percent) * (
        2 * core_overlap - F.col("core_size")
    ) - 2 * percent * F.col("size")
    with_cores = salted_join_summary(
        members.drop("sets"), cores, ["cell"], "sets", ["set_id"], "inner"
    )
    # Sets that would not match even the core get the sentinel, as they are better sorted by size.
    matches_core = F.col("slack") + (100 - percent) * F.col("core_size") >= 0
    return materialize(
        points.join(
            with_cores.select("set_id", "core_size", slack.alias("slack")),
            "set_id",
            "left",
        )
        .withColumn(
            "slack", F.when(matches_core, F.col("slack")).otherwise(_SLACK_SENTINEL)
        )
        .drop("core_size")
    )


def _pack_leaves(points: DataFrame) -> DataFrame:
    """Bulk-load the tree: sort the points and split them into leaves of bounded total ``room``."""
    sort_keys = ["cell", "slack", "size", "set_id"]
    blocked = with_range_blocks(points, [], sort_keys)
    leaf = F.expr(f"(room_through - room) div {_MAX_LEAF_SHINGLES}").alias("leaf")
    return materialize(
        with_running_totals(blocked, [], sort_keys, ["room"]).select(
            *points.columns, leaf
        )
    )


def _build_tree(points: DataFrame, groups: int, fan_out: int) -> list[DataFrame]:
    """Return the bounding boxes of each level, from the root's children down to the leaves."""

    def build_parent_level(boxes: DataFrame) -> DataFrame:
        parent_boxes = boxes.groupBy(F.col("parent").alias("node")).agg(
            *[
                F.min(name).alias(name)
                for name in ("min_cell", "min_size", "slack", "set_id")
            ],
            *[F.max(name).alias(name) for name in ("max_cell", "max_size")],
            F.sum("copies").alias("copies"),
            F.expr(
                f"array({', '.join(f'max(corner[{g}])' for g in range(groups))}) as corner"
            ),
        )
        return parent_boxes.withColumn("parent", F.expr(f"node div {fan_out}"))

    point_boxes = points.selectExpr(
        "leaf as parent",
        "counts as corner",
        *("slack", "set_id", "copies"),
        *[
            f"{axis} as {bound}_{axis}"
            for axis in ("cell", "size")
            for bound in ("min", "max")
        ],
    )
    leaves, metrics = materialize_with_metrics(
        build_parent_level(point_boxes), last=F.max("node")
    )
    levels = [leaves]
    while fan_out ** len(levels) <= (metrics["last"] or 0):
        levels.insert(0, materialize(build_parent_level(levels[0])))
    return levels


def _self_join_tree(levels: list[DataFrame], percent: int) -> list[DataFrame]:
    """Return the candidate box pairs (``left <= right``) that may contain a link, for each level.

    A pair is ``certain`` if every set in one box is linked to every set in the other. Such pairs
    are not expanded at the next level.
    """
    min_counts = F.zip_with("a.corner", "b.corner", lambda a, b: F.least(a, b))
    max_overlap = F.least(
        F.aggregate(min_counts, F.lit(0).cast("bigint"), lambda acc, x: acc + x),
        "a.max_size",
        "b.max_size",
    )
    same_cell = F.least("a.min_cell", "b.min_cell") == F.greatest(
        "a.max_cell", "b.max_cell"
    )
    frontier = levels[0].selectExpr("parent as left", "parent as right").distinct()
    box_pairs = []
    for boxes in levels:
        pairs = (
            frontier.join(boxes.selectExpr("parent as left", "struct(*) as a"), "left")
            .join(boxes.selectExpr("parent as right", "struct(*) as b"), "right")
            .filter(
                _meets_jaccard_threshold(
                    max_overlap, F.col("a.min_size") + F.col("b.min_size"), percent
                )
            )
            .select(
                F.col("a.node").alias("left"),
                F.col("b.node").alias("right"),
                *[
                    F.struct(f"{box}.set_id", f"{box}.copies").alias(box)
                    for box in "ab"
                ],
                F.greatest("a.min_cell", "b.min_cell").alias("min_cell"),
                F.least("a.max_cell", "b.max_cell").alias("max_cell"),
                (same_cell & (F.col("a.slack") + F.col("b.slack") >= 0)).alias(
                    "certain"
                ),
            )
            .filter(
                (F.col("left") <= F.col("right"))
                & (F.col("min_cell") <= F.col("max_cell"))
            )
        )
        box_pairs.append(materialize(pairs))
        frontier = box_pairs[-1].filter("not certain").select("left", "right")
    return box_pairs


def _expand_certain_links(
    levels: list[DataFrame], box_pairs: list[DataFrame], points: DataFrame
) -> DataFrame:
    """Expand ``certain`` pairs into ``_verify``'s schema, propagating link totals down the tree."""
    both_sides = F.array(
        F.expr("struct(left as node, a.set_id as linked_to, b.copies as links)"),
        F.expr("struct(right as node, b.set_id as linked_to, a.copies as links)"),
    )
    is_self_pair = (F.col("left") == F.col("right")).alias("with_itself")
    totals, box_edges = None, []
    for boxes, pairs in zip(levels, box_pairs, strict=True):
        certain_pairs = pairs.filter("certain")
        box_edges.append(certain_pairs.select("a.set_id", "b.set_id", F.lit(0)))
        node_links = certain_pairs.select(
            F.inline(F.array_distinct(both_sides)), is_self_pair
        )
        if totals is not None:
            parent_totals = totals.withColumnRenamed("node", "parent")
            inherited = (
                boxes.select("node", "parent")
                .join(parent_totals, "parent")
                .drop("parent")
            )
            node_links = node_links.unionByName(inherited)
        totals = node_links.groupBy("node").agg(
            F.min("linked_to").alias("linked_to"),
            F.sum("links").alias("links"),
            F.bool_or("with_itself").alias("with_itself"),
        )
    link_count = F.col("links") - F.when(
        F.col("with_itself"), F.col("copies")
    ).otherwise(0)
    members = points.join(totals.withColumnRenamed("node", "leaf"), "leaf")
    return reduce(
        DataFrame.union,
        box_edges,
        members.select("set_id", "linked_to", link_count.alias("links")),
    )


def _meets_jaccard_threshold(overlap, total_size, percent: int):
    """Check whether two sets with this overlap and combined size meet the Jaccard threshold."""
    return (100 + percent) * overlap >= percent * total_size


def _verify(
    leaf_pairs: DataFrame, points: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Verify candidate leaf pairs, emitting one row per linked set rather than one per link."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _find_tile_links(tile.sort_by("cell"), percent), _LINKS_SCHEMA
        )

    leaf = F.explode(F.array_distinct(F.array("left", "right"))).alias("leaf")
    pairs_by_leaf = leaf_pairs.select("left", "right", "min_cell", "max_cell", leaf)
    tiles = (
        tiled_join(points.select("set_id", "cell", "leaf"), pairs_by_leaf, ["leaf"])
        .filter(F.col("cell").between(F.col("min_cell"), F.col("max_cell")))
        .drop("min_cell", "max_cell")
        .join(sets, "set_id")
    )
    return (
        repartition_for_fanout(tiles, "left", "right")
        .groupBy("left", "right")
        .applyInArrow(verify_tile, "set_id bigint, linked_to bigint, links bigint")
    )


def _label_documents(
    sketches: DataFrame, distinct_sets: DataFrame, links: DataFrame
) -> DataFrame:
    linked_sets = materialize(
        connected_components(
            links.groupBy(F.col("set_id").alias("node")).agg(
                F.sum("links").alias("links")
            ),
            links.select(F.col("set_id").alias("a"), F.col("linked_to").alias("b")),
        ).withColumnRenamed("node", "set_id")
    )
    component_stats = linked_sets.groupBy("component").agg(
        F.min("set_id").alias("first_id"), F.count("*").alias("sets")
    )
    labelled = distinct_sets.drop("n_shingles").join(
        salted_join_summary(
            linked_sets, component_stats, ["component"], "sets", ["set_id"]
        ),
        "set_id",
        "left",
    )
    is_blank = F.col("n_shingles") == 0
    component = F.when(is_blank, F.col("doc_id")).otherwise(
        F.coalesce("first_id", "set_id")
    )
    n_links = F.when(is_blank, 0).otherwise(
        F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    )
    return salted_join_summary(
        sketches.drop("probe"), labelled, ["digest"], "copies", ["doc_id"]
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        n_links.alias("n_links"),
    )


def _compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array and its offsets."""
    words = WordBatch(pc.ascii_lower(texts))
    hashes = words.hashes()
    shingles = reduce_windows(hashes, width)
    keep_mask = words.starts_window(width) | (words.position == 0)
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= width:
            shingles[start : end - width + 1].sort()
        elif end > start:
            shingles[start] = xxhash.xxh3_64_intdigest(hashes[start:end].tobytes())
    keep_mask[1:] &= (shingles[1:] != shingles[:-1]) | (words.position[1:] == 0)
    return shingles[keep_mask], lengths_to_offsets(keep_mask)[words.bounds]


def _compute_sketches(batch: pa.RecordBatch, width: int, percent: int) -> dict:
    shingles, offsets = _compute_shingle_sets(batch["text"], width)
    # Probe 4/3 of the fraction of unique shingles that rules a set out, to allow for variance.
    probe_mask = shingles >> np.uint64(48) < (1 << 16) * (100 - percent) * 4 // 300
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": np.diff(offsets),
        "digest": [
            xxhash.xxh3_128_digest(shingles[a:b].tobytes())
            for a, b in pairwise(offsets)
        ],
        "probe": to_list_array(
            shingles[probe_mask].view(np.int64), lengths_to_offsets(probe_mask)[offsets]
        ),
    }


def _compute_set_features(batch: pa.RecordBatch, width: int, groups: int) -> dict:
    shingles, offsets = _compute_shingle_sets(batch["text"], width)
    vector_offsets = np.arange(batch.num_rows + 1) * groups
    group_ids = (shingles % np.uint64(groups)).astype(np.int64)
    counts = np.bincount(
        np.repeat(vector_offsets[:-1], np.diff(offsets)) + group_ids,
        minlength=vector_offsets[-1],
    )
    return {
        "set_id": batch["doc_id"],
        "copies": batch["copies"],
        "size": np.diff(offsets),
        "counts": to_list_array(counts.astype(np.int32), vector_offsets),
        "shingles": to_list_array(shingles.view(np.int64), offsets),
    }


def _find_tile_links(tile: pa.Table, percent: int) -> Iterator[pa.RecordBatch]:
    """Yield the linked sets of a leaf pair, one batch per cell.

    Each row holds a set, the root of its component and its linked document count within the tile.
    """
    ids, copies, sizes, leaf, cell = (
        tile[name].to_numpy() for name in ("set_id", "copies", "size", "leaf", "cell")
    )
    counts = pc.list_flatten(tile["counts"]).to_numpy().reshape(len(ids), -1)
    shingles = np.split(
        pc.list_flatten(tile["shingles"]).to_numpy(), np.cumsum(sizes)[:-1]
    )
    left = tile["left"][0].as_py()
    right = tile["right"][0].as_py()
    for members in np.split(
        np.arange(len(ids)), np.flatnonzero(cell[1:] != cell[:-1]) + 1
    ):
        candidates = np.zeros((len(members), len(members)), bool)
        right_indices = np.flatnonzero(leaf[members] == right)
        for row in np.flatnonzero(leaf[members] == left):
            columns = (
                right_indices[right_indices > row] if left == right else right_indices
            )
            current, others = members[row], members[columns]
            max_overlap = np.minimum(counts[current], counts[others]).sum(axis=1)
            candidates[row, columns] = _meets_jaccard_threshold(
                max_overlap, sizes[current] + sizes[others], percent
            )
        candidates |= candidates.T
        has_candidate = candidates.any(axis=1)
        if not has_candidate.any():
            continue
        members = members[has_candidate]
        overlaps = _pairwise_intersection_sizes(
            [shingles[member] for member in members]
        )
        adjacency = candidates[np.ix_(has_candidate, has_candidate)]
        adjacency &= _meets_jaccard_threshold(
            overlaps, np.add.outer(sizes[members], sizes[members]), percent
        )
        arrays = [
            ids[members],
            ids[members[_find_component_roots(adjacency)]],
            adjacency @ copies[members],
        ]
        yield pa.record_batch(arrays, _LINKS_SCHEMA).filter(adjacency.any(axis=1))


def _pairwise_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute all pairwise intersection sizes by blockwise multiplication of incidence matrices."""
    set_indices = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    # Codes follow first appearance, so each block touches few sets unless most of them overlap.
    codes = pa.array(np.concatenate(sets)).dictionary_encode().indices.to_numpy()
    blocks, columns = np.divmod(codes, _SHINGLES_PER_PRODUCT)
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    for postings in np.split(np.argsort(blocks), np.cumsum(np.bincount(blocks))[:-1]):
        block_sets, rows = np.unique(set_indices[postings], return_inverse=True)
        incidence = np.zeros((len(block_sets), _SHINGLES_PER_PRODUCT), np.float32)
        incidence[rows, columns[postings]] = 1
        overlaps[np.ix_(block_sets, block_sets)] += (incidence @ incidence.T).astype(
            np.int64
        )
    return overlaps


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's component, given a symmetric adjacency matrix."""
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
