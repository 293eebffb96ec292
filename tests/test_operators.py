"""Tests comparing DataFrame operators with naive references, using hot keys and many blocks."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.building import make_df
from tests.comparing import assert_same_rows, to_sorted_tuples
from tractwise.operators import joins, ordering, ranking
from tractwise.operators.components import connected_components
from tractwise.operators.logistic import fit_logistic
from tractwise.operators.reshaping import repeat_rows
from tractwise.operators.sampling import poisson_draws, stratified_sample
from tractwise.operators.similarity import find_most_similar_sets

pytestmark = pytest.mark.usefixtures("many_blocks")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where one key and one value each cover well over a third of the rows."""
    rng = random.Random(0)
    rows = [
        (
            row_id,
            rng.choice(["hot", "hot", "hot", None, "b"]),
            rng.choice(
                [0.0, 0.0, -0.0, None, rng.gauss(0, 1), rng.uniform(-1, 1) * 1e12]
            ),
            rng.randrange(4),
            rng.random() * 10 ** rng.randrange(12),
        )
        for row_id in range(3000)
    ]
    rows.append((3000, "alone", 1.0, 1, 1.0))
    return make_df(
        spark, "id bigint, key string, value double, small bigint, amount double", rows
    )


@pytest.mark.parametrize(
    "keys, broadcast", [([], 9999), (["key"], 9999), (["key"], 50), ([], 0)]
)
def test_rank_counts_equal_window_rank_minus_one(skewed, keys, broadcast):
    window = Window.partitionBy(*keys)
    expected_df = skewed.select(
        "id",
        *[
            (F.rank().over(window.orderBy(name)) - 1)
            .cast("bigint")
            .alias(f"{name}_below")
            for name in ("value", "small")
        ],
        F.count("*").over(window).alias("group_rows"),
    )
    actual_df = ranking.with_rank_counts(skewed, ["value", "small"], keys, broadcast)
    assert_same_rows(actual_df.select(*expected_df.columns), expected_df)


def test_approx_ranks_stay_within_error_bound_when_rows_exceed_sketch_size(spark):
    value = F.when(F.col("id") % 3 == 0, 0.5).when(F.col("id") % 7 > 0, F.sin("id"))
    df = spark.range(100_000, numPartitions=8).select(value.alias("value"))
    ranked = (
        ranking.with_approx_percent_ranks(df, {"rank": "value"}).toArrow().to_pandas()
    )
    exact_ranks = (ranked.value.rank(method="min", na_option="top") - 1) / (
        len(ranked) - 1
    )
    assert (ranked["rank"] - exact_ranks).abs().max() <= 0.005


def test_exact_quantiles_match_spark_percentile(skewed):
    fractions = {"lowest": 0.0, "p25": 0.25, "median": 0.5, "highest": 1.0}
    counts_df = skewed.dropna(subset="value").groupBy("key", "value").count()
    cumulative_df = ranking.with_cumulative_counts(counts_df, ["key"], "value", "count")
    assert_same_rows(
        cumulative_df.groupBy("key").agg(
            *ranking.exact_quantiles("value", "count", fractions)
        ),
        skewed.groupBy("key").agg(
            *[F.percentile("value", p).alias(n) for n, p in fractions.items()]
        ),
    )


def test_range_blocks_split_hot_key(skewed):
    blocked_df = ordering.with_range_blocks(skewed, ["key"], ["id"])
    block_sizes = [
        row["count"]
        for row in blocked_df.groupBy("key", ordering.BLOCK_COLUMN).count().collect()
    ]
    assert max(block_sizes) < skewed.count() / 5


def test_running_totals_match_window_sum_and_end_exactly_at_group_total(skewed):
    order = [F.desc("small"), F.asc("id")]
    blocked_df = ordering.with_range_blocks(skewed, ["key"], order)
    actual_df = ordering.with_running_totals(blocked_df, ["key"], order, ["amount"])
    window = Window.partitionBy("key")
    expected_df = skewed.select(
        "id",
        F.sum("amount").over(window.orderBy(*order)).alias("amount_through"),
        F.sum("amount").over(window).alias("amount_total"),
    )
    assert_same_rows(actual_df.select(*expected_df.columns), expected_df)
    hot_key_rows = actual_df.where("key = 'hot'").orderBy(*order).toArrow().to_pandas()
    assert hot_key_rows.amount_through.is_monotonic_increasing
    assert hot_key_rows.amount_through.iloc[-1] == hot_key_rows.amount_total.iloc[-1]


def test_nearest_values_propagate_across_all_null_blocks(skewed):
    sparse_df = skewed.select(
        "id", "key", F.when(F.col("id") % 701 == 5, F.col("id")).alias("mark")
    )
    blocked_df = ordering.with_range_blocks(sparse_df, ["key"], ["id"])
    window = Window.partitionBy("key").orderBy("id")
    expected_df = sparse_df.select(
        "*",
        F.max("mark")
        .over(window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("mark_before"),
        F.min("mark")
        .over(window.rowsBetween(1, Window.unboundedFollowing))
        .alias("mark_after"),
    )
    actual_df = ordering.with_nearest_values(blocked_df, ["key"], ["id"], "mark")
    assert_same_rows(actual_df.select(*expected_df.columns), expected_df)


def test_broadcast_hint_is_applied_only_within_row_limit(spark):
    df = spark.range(10)
    assert joins.broadcast_if_small(df, max_rows=10) is not df
    assert joins.broadcast_if_small(df, max_rows=9) is df


def test_tiled_join_matches_inner_join_and_spreads_hot_key_across_partitions(skewed):
    left_df = skewed.where("id < 40").select("key", "id")
    right_df = skewed.select("key", "amount")
    joined_df = joins.tiled_join(left_df, right_df, ["key"], tile_rows=50)
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    assert (
        joined_df.where("key = 'hot'").select(F.spark_partition_id()).distinct().count()
        > 4
    )


def test_repeat_rows_in_chunks(spark):
    copies = {"none": 0, "one": 1, "full": 10, "just over": 11, "many": 95}
    repeated_df = repeat_rows(
        make_df(spark, "name string, n bigint", copies.items()), "n", chunk=10
    )
    assert to_sorted_tuples(repeated_df) == sorted(
        (name, i + 1) for name, n in copies.items() for i in range(n)
    )


def test_stratified_sample_is_uniform_with_duplicate_rows(spark):
    stratum = ["common"] * 30 + ["few"] * 9 + ["single"]
    df = make_df(
        spark, "stratum bigint, kind string", itertools.product(range(2000), stratum)
    )
    sample_counts = Counter(
        row.kind for row in stratified_sample(df, ["stratum"], 4, seed=0).collect()
    )
    for kind, copies in Counter(stratum).items():
        expected = 2000 * 4 * copies / len(stratum)
        assert abs(sample_counts[kind] - expected) < 3 * math.sqrt(expected)


@pytest.mark.parametrize("edges_at_once", [10, 1_000_000])
def test_connected_components_of_long_chain_star_cycle_and_isolated_nodes(
    spark, edges_at_once
):
    groups = [range(0, 2000), range(2000, 2500), range(2500, 2503), [2503], [2504]]
    edges = [*itertools.pairwise(groups[0]), *((leaf, 2000) for leaf in groups[1])]
    edges += [(2500, 2501), (2501, 2502), (2502, 2500), (2501, 2500), (2503, 2503)]
    components_df = connected_components(
        spark.range(2505).toDF("node"),
        make_df(spark, "a bigint, b bigint", edges),
        edges_at_once,
    )
    members = (
        components_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(row[1] for row in members) == [list(group) for group in groups]


def test_connected_components_of_chains_with_random_node_ids(spark):
    ids = random.Random(0).sample(range(-(2**61), 2**61), 600)
    chains = [ids[:400], ids[400:598], ids[598:]]
    edges = [pair for chain in chains for pair in itertools.pairwise(chain)]
    nodes_df = make_df(spark, "node bigint", zip(ids))
    components_df = connected_components(
        nodes_df, make_df(spark, "a bigint, b bigint", edges), 1
    )
    members = (
        components_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(row[1] for row in members) == sorted(map(sorted, chains))


@pytest.mark.parametrize("crowd", [0, 12, 1000])
def test_most_similar_sets_are_exact_for_any_hot_item_threshold(spark, crowd):
    rng = random.Random(0)
    sets = {
        f"owner {i:02d}": {
            int(rng.paretovariate(0.5)) % 60 for _ in range(rng.randint(1, 12))
        }
        for i in range(80)
    }
    sets |= {f"copy {i}": {1, 2, i % 2} for i in range(11)}
    sets |= {f"dense {i}": set(rng.sample(range(1, 13), 6)) for i in range(150)}
    expected = []
    for owner, items in sets.items():
        candidates = [
            (
                -len(items & other_items) / len(items | other_items),
                other,
                len(items & other_items),
            )
            for other, other_items in sets.items()
            if other != owner and items & other_items
        ]
        for rank, (neg_jaccard, other, shared_count) in enumerate(
            sorted(candidates)[:3], 1
        ):
            expected.append((owner, rank, other, shared_count, -neg_jaccard))
    rows = [(owner, item) for owner, items in sets.items() for item in items]
    memberships_df = make_df(spark, "owner string, item bigint", rows)
    assert to_sorted_tuples(find_most_similar_sets(memberships_df, 3, crowd)) == sorted(
        expected
    )


def test_fit_logistic_matches_with_and_without_broadcast(spark):
    df = spark.range(600).selectExpr(
        "id % 200 as key", "double(id > 200) as x", "id > 400 as y"
    )
    shuffle_fits_df = fit_logistic(df, "key", ["x"], "y", broadcast_rows=0)
    broadcast_fits_df = fit_logistic(df, "key", ["x"], "y")
    columns = ["key", "rows", "positives", "coefficients[0]", "coefficients[1]"]
    assert_same_rows(
        shuffle_fits_df.selectExpr(*columns), broadcast_fits_df.selectExpr(*columns)
    )


def test_fit_logistic_converges_on_separable_single_class_and_extreme_inputs(spark):
    groups = {
        "separable": [(x, x > 0) for x in np.linspace(-5, 5, 50)],
        "all false": [(x, False) for x in np.linspace(0, 1, 50)],
        "huge": [(x, x > 0.7) for x in np.linspace(0, 1, 50)]
        + [(7e5, False), (-7e5, True)],
    }
    rows = [(key, float(x), bool(y)) for key, pairs in groups.items() for x, y in pairs]
    observations_df = make_df(spark, "key string, x double, y boolean", rows)
    fits = fit_logistic(observations_df, "key", ["x"], "y").collect()
    assert len(fits) == len(groups)
    for fit in fits:
        x, y = np.array(groups[fit.key]).T
        design_matrix = np.column_stack([np.ones(len(x)), x])
        probabilities = (1 + np.tanh(design_matrix @ fit.coefficients / 2)) / 2
        assert (
            np.linalg.norm(design_matrix.T @ (y - probabilities) - fit.coefficients)
            < 2e-3
        )


@pytest.mark.parametrize("mean", [0, 1, 8, 9, 60])
def test_poisson_draws_match_distribution_including_tail(spark, mean):
    samples = (
        spark.range(1000)
        .select(F.explode(poisson_draws(F.lit(mean), 1000, 0, "id")))
        .toArrow()
    )
    observed = np.bincount(samples[0].to_numpy(), minlength=120) / samples.num_rows
    expected = np.array(
        [math.exp(-mean) * mean**n / math.factorial(n) for n in range(120)]
    )
    assert np.abs(np.cumsum(observed - expected)).max() < 0.002
    assert observed[expected > 1e-5].all()


def test_cumulative_counts_spread_narrow_value_range_across_blocks(spark):
    counts_df = (
        spark.range(8000).groupBy((0.5 + F.col("id") * 1e-12).alias("value")).count()
    )
    block_sizes_df = (
        ranking.with_cumulative_counts(counts_df, [], "value", "count")
        .groupBy(ordering.BLOCK_COLUMN)
        .count()
    )
    assert max(row["count"] for row in block_sizes_df.collect()) < 1500


def test_salted_summary_join_spreads_hot_key_across_partitions(skewed, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    key_counts_df = skewed.groupBy("key").count()
    joined_df = joins.salted_join_summary(
        skewed, key_counts_df, ["key"], "count", ["id"]
    )
    assert_same_rows(joined_df, joins.join_null_safe(skewed, key_counts_df, ["key"]))
    assert (
        joined_df.where("key = 'hot'").select(F.spark_partition_id()).distinct().count()
        > 4
    )


def test_join_lookup_above_broadcast_limit_matches_inner_join(skewed):
    lookup_df = skewed.where("id < 20").selectExpr("small", "id as other")
    joined_df = joins.join_lookup(skewed, lookup_df, ["small"], ["id"], max_rows=0)
    assert_same_rows(joined_df, skewed.join(lookup_df, "small"))


@pytest.mark.parametrize("max_ids", [2, 100, 10_000])
def test_anti_join_ids_is_exact_regardless_of_bloom_filter_saturation(skewed, max_ids):
    remaining_df = joins.anti_join_ids(
        skewed, skewed.where("id % 3 = 0"), "id", max_ids
    )
    assert_same_rows(remaining_df, skewed.where("id % 3 > 0"))
    candidates_df = joins.prefilter_by_bloom_filter(
        skewed, remaining_df.selectExpr("int(id) as id"), "id", max_ids
    )
    assert_same_rows(candidates_df.where("id % 3 > 0"), remaining_df)
    assert (candidates_df.count() < 2010) == (max_ids == 10_000)


def test_replicated_lookup_is_not_broadcast_despite_small_size_estimate(spark, capsys):
    df = spark.range(10_000_000).withColumn("key", F.col("id") % 1000)
    lookup_df = spark.range(1000).toDF("key")
    joins.join_lookup(df, lookup_df, ["key"], ["id"], max_rows=999).explain()
    assert "Broadcast" not in capsys.readouterr().out
