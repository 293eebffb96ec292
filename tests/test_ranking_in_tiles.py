"""Tests for ranking high-cardinality columns and for the bootstrap that ranks each replicate."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.building import make_df
from tests.comparing import assert_same_rows
from tractwise.operators.ranking import with_rank_counts
from tractwise.plans.marts import scoring
from tractwise.plans.opportunity import stability


def test_ranking_multiple_columns_shuffles_rows_once(spark, capsys):
    df = spark.range(500).select("id", F.sin("id").alias("a"), F.cos("id").alias("b"))
    with_rank_counts(df, ["a", "b", "id"], broadcast_rows=10).explain()
    plan_text = capsys.readouterr().out
    assert (
        plan_text.count("Range (0, 500") == 1
        and plan_text.count("REPARTITION_BY_NUM") == 1
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_ranks_are_exact_across_tiles_with_ties_and_extreme_values(spark, keys):
    edge_cases = [
        None,
        0.0,
        -0.0,
        7.5,
        7.5,
        7.5,
        5e-324,
        *map(float, ("nan", "inf", "-inf")),
    ]
    values = edge_cases * 60 + [(n * 37 % 400 - 200) / 8 for n in range(600)]
    rows = [(n, n % 11 or None, value, n % 7 or None) for n, value in enumerate(values)]
    df = make_df(spark, "id bigint, key int, value double, small bigint", rows)
    window = Window.partitionBy(*keys)
    columns = ["value", "small"]
    rank_exprs = {
        f"{name}_below": F.rank().over(window.orderBy(name)).cast("long") - 1
        for name in columns
    }
    expected_df = df.withColumns(
        {**rank_exprs, "group_rows": F.count("*").over(window)}
    )

    actual_df = with_rank_counts(df, columns, keys, broadcast_rows=0, tile_rows=25)
    assert_same_rows(actual_df.drop("value"), expected_df.drop("value"))


def test_bootstrap_intervals_and_probabilities_match_row_per_replicate_reference(
    untidy,
):
    replicates, top_n = 20, 2
    metrics_df = stability.resample_tract_metrics(
        untidy.purchases, untidy.demographics, replicates, 0
    )
    rank_window = Window.partitionBy("replicate", "short_name").orderBy(
        *scoring.score_sort_order()
    )
    resampled_score = F.when(F.col("replicate") > 0, F.col("opportunity_score"))
    expected_df = (
        scoring.with_score(metrics_df, ["replicate"])
        .join(untidy.metros, "msa_md")
        .withColumn(
            "is_top",
            resampled_score.isNotNull() & (F.row_number().over(rank_window) <= top_n),
        )
        .groupBy("short_name", "census_tract", "msa_md")
        .agg(
            F.expr("max(if(replicate = 0, opportunity_score, null))").alias(
                "opportunity_score"
            ),
            F.percentile(resampled_score, 0.025).alias("score_low"),
            F.percentile(resampled_score, 0.975).alias("score_high"),
            (F.count(resampled_score) / replicates).alias("scored_share"),
            (F.count_if("is_top") / replicates).alias("top_probability"),
        )
        .dropna(subset="opportunity_score")
    )
    actual_df = stability.score_bootstrap_intervals(
        untidy.purchases, untidy.demographics, untidy.metros, replicates, top=top_n
    )
    assert_same_rows(actual_df, expected_df)
