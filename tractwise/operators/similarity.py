"""Exact top-k set similarity search using Jaccard similarity.

Identical sets are deduplicated first. Counting the items that two sets share is cheap when each
item is in few sets, but quadratic for an item that is in nearly all, so items are split in two.

* A *rare* item is in at most ``frequency_threshold`` sets. It is counted directly, with a bounded
  amount of work per membership.
* Pairs that share only *frequent* items are found by a filtered search. Pairs sharing rare items,
  plus a few sets whose least common frequent items are similar, give each set a lower bound on its
  k-th highest similarity. With items sorted by ascending frequency, a pair can reach that bound
  only if its first common item comes early in both sets (the prefix and position filters of Xiao
  et al., 2008). Remaining candidates are verified in the task that finds them, and only each set's
  top ``k`` are shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractwise.functions import with_pushdown_barrier
from tractwise.functions.numbers import bit_length
from tractwise.operators.joins import BROADCAST_ROWS, salted_join_summary, tiled_join
from tractwise.operators.ordering import BLOCK_COLUMN, top_k, with_range_blocks
from tractwise.operators.reshaping import repartition_for_fanout
from tractwise.sources.scratch import materialize, materialize_with_metrics

FREQUENT_ITEM_THRESHOLD = 512
# Number of sets on each side, sorted by frequent items, used to compute a set's lower bound.
_SORTED_NEIGHBOUR_WINDOW = 24
_PAIR_COLUMNS = ("id", "other_id", "shared", "overlap", "other_first_owner")


def find_most_similar_sets(
    memberships: DataFrame, k: int, frequency_threshold: int = FREQUENT_ITEM_THRESHOLD
) -> DataFrame:
    """For each ``owner``, find the ``k`` other owners with the most similar item sets.

    ``memberships`` holds distinct, non-null pairs of ``owner`` and ``item`` and is read several
    times. Returns ``owner``, ``list_position``, ``other_owner``, ``shared`` and ``overlap`` (the
    Jaccard similarity). Disjoint sets are excluded, and ties are broken by ascending owner.
    """
    digest = F.struct(*[F.bit_xor(F.xxhash64(F.lit(seed), "item")) for seed in (0, 1)])
    owners = materialize(
        memberships.groupBy("owner").agg(
            F.count("*").alias("size"), digest.alias("digest")
        )
    )
    # Only the first k + 1 owners of a set can be in any top k, even for owners of that same set.
    owners_by_set = top_k(owners, ["digest"], ["owner"], k + 1).groupBy(
        "digest", "size"
    )
    sets = materialize(
        owners_by_set.agg(
            F.min("owner").alias("first_owner"), F.collect_list("owner").alias("owners")
        )
        .join(owners.groupBy("digest").agg(F.count("*").alias("copies")), "digest")
        .withColumn("id", F.monotonically_increasing_id())
    )
    set_items = memberships.join(sets.selectExpr("first_owner as owner", "id"), "owner")
    self_pairs = sets.selectExpr(
        "id", "id as other_id", "size as shared", "1d as overlap"
    )
    set_candidates = (
        _top_k_for_distinct_sets(set_items.drop("owner"), sets, k, frequency_threshold)
        .select(*self_pairs.columns)
        .union(self_pairs)
        .join(
            sets.selectExpr("id as other_id", "explode(owners) as other_owner"),
            "other_id",
        )
        .groupBy("id")
        .agg(
            F.collect_list(F.struct("other_owner", "shared", "overlap")).alias("offers")
        )
        .join(sets.select("id", "digest", "copies"), "id")
    )
    owner_candidates = salted_join_summary(
        owners, set_candidates, ["digest"], "copies", ["owner"], "inner"
    )
    owner_pairs = owner_candidates.select("owner", F.inline("offers")).filter(
        "owner != other_owner"
    )
    nearest = top_k(owner_pairs, ["owner"], [F.desc("overlap"), "other_owner"], k)
    return nearest.select("owner", "list_position", "other_owner", "shared", "overlap")


def _top_k_for_distinct_sets(
    set_items: DataFrame, sets: DataFrame, k: int, frequency_threshold: int
) -> DataFrame:
    """Return the ``k`` most similar pairs for each distinct set."""
    sets = sets.select("id", "size", "first_owner")
    frequent_items, metrics = materialize_with_metrics(
        set_items.groupBy("item").count().filter(F.col("count") > frequency_threshold),
        items=F.count("*"),
    )
    if not metrics["items"]:
        return _top_k_pairs(
            _with_similarity(
                _join_both_sets(_count_shared_rare_items(set_items), sets),
                F.col("quiet"),
            ),
            k,
        )

    flagged_items = materialize(
        salted_join_summary(
            set_items, frequent_items, ["item"], "count", ["id"], "left", BROADCAST_ROWS
        )
    )
    items_by_frequency = F.sort_array(F.collect_list(F.struct("count", "item")))[
        "item"
    ].alias("crowded")
    item_lists = (
        flagged_items.filter(F.col("count").isNotNull())
        .groupBy("id")
        .agg(items_by_frequency)
    )
    sets = materialize(sets.join(item_lists, "id", "left"))
    frequent_item_sets = sets.filter(F.col("crowded").isNotNull())

    seed_pairs = _count_shared_rare_items(
        flagged_items.filter(F.col("count").isNull())
    ).union(_sorted_neighbour_pairs(frequent_item_sets))
    seed_pairs = seed_pairs.groupBy("id", "other_id").agg(F.sum("quiet").alias("quiet"))
    shared_count = F.col("quiet") + F.greatest(
        F.size(_shared_frequent_items()), F.lit(0)
    )
    initial_top_k = materialize(
        _top_k_pairs(
            _with_similarity(_join_both_sets(seed_pairs, sets), shared_count), k
        )
    )
    lower_bounds = initial_top_k.filter(F.col("list_position") == k).selectExpr(
        "id", "overlap as floor"
    )
    candidates = find_frequent_item_candidates(
        frequent_item_sets.join(lower_bounds, "id", "left").fillna({"floor": 0}), k
    )
    # Pairs that also share rare items are undercounted here, but were counted in full above.
    verified = _with_similarity(candidates, F.size("common")).filter("overlap >= floor")
    merged = (
        initial_top_k.union(_top_k_pairs(verified, k))
        .groupBy("id", "other_id", "other_first_owner")
        .agg(F.max("shared").alias("shared"), F.max("overlap").alias("overlap"))
    )
    return _top_k_pairs(merged, k)


def find_frequent_item_candidates(sets: DataFrame, k: int) -> DataFrame:
    """Return distinct pairs whose ``common`` frequent items alone may reach the lower bound.

    The bound is the minimum similarity in the first set's ``floor`` column.
    """
    exploded_items = F.posexplode("crowded").alias("skipped", "item")
    # Among sets with the same frequent items, a smaller set always scores higher on those items.
    smallest_sets = top_k(
        sets.drop("floor"), ["crowded"], ["size", "first_owner"], k + 1
    )
    inverted_index = _add_other_prefix(
        smallest_sets.drop("list_position").select("*", exploded_items)
    ).withColumns(
        {"item": F.col("other_item"), "depth": bit_length(F.col("other_skipped") + 1)}
    )
    # Every item in the other set before the first common item increases the size of the union.
    suffix_size = F.size("crowded") - F.col("skipped")
    max_skipped = F.floor(F.try_divide(suffix_size, "floor") - F.col("size") + 1e-6)
    max_length = sets.agg(F.max(F.size("crowded"))).first()[0]
    max_depth = bit_length(F.least(max_skipped, F.lit(max_length)) + 1)
    probes = (
        sets.select("*", exploded_items)
        .filter(suffix_size / F.col("size") >= F.col("floor"))
        .withColumn("depth", F.explode(F.sequence(F.lit(1), max_depth)))
    )
    max_shared = F.least(suffix_size, F.size("other_crowded") - F.col("other_skipped"))
    return (
        tiled_join(probes, materialize(inverted_index), ["item", "depth"])
        .filter(
            (F.col("id") != F.col("other_id"))
            & (_jaccard_similarity(max_shared) >= F.col("floor"))
        )
        .select("*", with_pushdown_barrier(_shared_frequent_items()).alias("common"))
        .filter(F.col("common")[0] == F.col("item"))
    )


def _count_shared_rare_items(set_items: DataFrame) -> DataFrame:
    """Count rare items shared by ``id`` and ``other_id`` as ``quiet``, in both directions."""
    by_item = repartition_for_fanout(set_items.select("item", "id"), "item").groupBy(
        "item"
    )
    higher_ids = F.slice("ids", F.col("index") + 2, F.size("ids"))
    adjacency_lists = (
        by_item.agg(F.sort_array(F.collect_list("id")).alias("ids"))
        .select("ids", F.posexplode("ids").alias("index", "low"))
        .select("low", higher_ids.alias("later"))
    )
    # Shuffle lists instead of pairs, so that each pair is fully aggregated within one task.
    counts = (
        repartition_for_fanout(adjacency_lists, "low")
        .select("low", F.explode("later").alias("high"))
        .groupBy("low", "high")
        .agg(F.count("*").alias("quiet"))
    )
    symmetric_pairs = counts.withColumn("id", F.explode(F.array("low", "high")))
    other_id = F.when(F.col("id") == F.col("low"), F.col("high")).otherwise(
        F.col("low")
    )
    return symmetric_pairs.select("id", other_id.alias("other_id"), "quiet")


def _sorted_neighbour_pairs(sets: DataFrame) -> DataFrame:
    """Pair each set with its neighbours in a sliding window ordered by frequent items."""
    sort_cols = ["crowded", "size", "id"]
    window = (
        Window.partitionBy(BLOCK_COLUMN)
        .orderBy(*sort_cols)
        .rowsBetween(-_SORTED_NEIGHBOUR_WINDOW, _SORTED_NEIGHBOUR_WINDOW)
    )
    return (
        with_range_blocks(sets, [], sort_cols)
        .select("id", F.collect_list("id").over(window).alias("near"))
        .select("id", F.explode("near").alias("other_id"), F.lit(0).alias("quiet"))
        .filter("id != other_id")
    )


def _shared_frequent_items() -> Column:
    return F.array_intersect("crowded", "other_crowded")


def _jaccard_similarity(shared_count: Column) -> Column:
    return shared_count / (F.col("size") + F.col("other_size") - shared_count)


def _with_similarity(pairs: DataFrame, shared_count: Column) -> DataFrame:
    return pairs.withColumn("shared", shared_count.cast("bigint")).withColumn(
        "overlap", _jaccard_similarity(F.col("shared"))
    )


def _top_k_pairs(pairs: DataFrame, k: int) -> DataFrame:
    return top_k(
        pairs.select(*_PAIR_COLUMNS),
        ["id"],
        [F.desc("overlap"), "other_first_owner"],
        k,
    )


def _join_both_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    return pairs.join(sets, "id").join(_add_other_prefix(sets), "other_id")


def _add_other_prefix(sets: DataFrame) -> DataFrame:
    return sets.toDF(*[f"other_{name}" for name in sets.columns])
