"""Tests for the scans, shuffles and broadcasts in the main queries' physical plans."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tractwise.functions.geo import has_valid_coordinates
from tractwise.operators.joins import checkpoint_lookup
from tractwise.operators.proximity import sum_within_radius
from tractwise.operators.ranking import with_cumulative_counts
from tractwise.plans.ingest.applications import select_lines_to_load, classify_lines
from tractwise.plans.maintenance.exports import filter_applications
from tractwise.plans.marts.denials import tract_denials
from tractwise.plans.marts.staging import stage_applications

SHUFFLE = "Exchange hashpartitioning"
NON_SCALABLE_OPERATORS = (
    "SinglePartition",
    "CartesianProduct",
    "NestedLoopJoin",
    "EvalPython",
)


@pytest.fixture
def plan(configure, capsys):
    """Provide a function that returns a DataFrame's physical plan with auto-broadcast disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.maxMetadataStringLength", "1000")

    def explain(df, allowed: str = "") -> str:
        capsys.readouterr()
        df.explain()
        plan_text = capsys.readouterr().out
        assert not [
            op for op in NON_SCALABLE_OPERATORS if op in plan_text and op != allowed
        ]
        return plan_text

    return explain


def test_staging_broadcasts_market_lookup_without_shuffle(plan, untidy):
    plan_text = plan(stage_applications(untidy.table("applications"), untidy.lookup))
    assert "BroadcastHashJoin" in plan_text and SHUFFLE not in plan_text
    assert "EqualTo(loan_purpose,1)" in plan_text


def test_denial_mart_shuffles_partial_counts_once_and_prunes_columns(plan, untidy):
    plan_text = plan(tract_denials(untidy.purchases))
    assert plan_text.count(SHUFFLE) == 1 and "partial_count" in plan_text
    assert "loan_amount" not in plan_text and "income" not in plan_text


def test_export_filters_are_pushed_down_to_scan(plan, untidy):
    plan_text = plan(
        filter_applications(untidy.table("applications"), untidy.table("market_lookup"))
    )
    assert (
        "In(activity_year, [2022,2023])" in plan_text
        and "In(action_taken, [1,3])" in plan_text
    )


def test_load_does_not_shuffle_body_and_pushes_down_year_filter(
    plan, untidy, monkeypatch
):
    write_plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        write_plans.append(plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    lines_df = select_lines_to_load(untidy.table("application_extracts"))
    plan_text = plan(classify_lines(lines_df.filter("request_year = 2023")))
    assert "EqualTo(request_year,2023)" in plan_text and SHUFFLE not in plan_text
    (selection_plan,) = write_plans
    after_shuffle, before_shuffle = selection_plan.split(SHUFFLE)
    shuffle_input = before_shuffle.splitlines()[1]
    assert (
        "partial_max_by" in shuffle_input
        and "body" not in after_shuffle + shuffle_input
    )


def test_global_ranking_sends_one_row_per_block_to_single_partition(plan, spark):
    counts_df = spark.range(100).groupBy(F.sin("id").alias("value")).count()
    plan_text = plan(
        with_cumulative_counts(counts_df, [], "value", "count"),
        allowed="SinglePartition",
    )
    _, before_shuffle = plan_text.split("SinglePartition")
    assert "HashAggregate(keys=[_group_block" in before_shuffle.splitlines()[1]


def test_lookup_join_uses_broadcast_or_skew_join(plan, configure, spark):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_key = F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(0)
    df = spark.range(100_000, numPartitions=8).withColumn("key", skewed_key)
    counts_df = df.groupBy("key").count()

    assert SHUFFLE not in plan(df.join(checkpoint_lookup(counts_df), "key"))
    shuffle_join_df = df.join(checkpoint_lookup(counts_df, max_rows=100), "key")
    assert shuffle_join_df.toArrow().num_rows == 100_000
    assert "skew=true" in plan(shuffle_join_df)


def test_lookup_over_row_limit_is_not_broadcast_regardless_of_file_size(spark, capsys):
    df = spark.range(1000)
    df.join(checkpoint_lookup(df.groupBy("id").count(), max_rows=999), "id").explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_radius_search_uses_equi_join(plan, untidy):
    points_df = untidy.centroids.filter(has_valid_coordinates()).withColumn(
        "tracts", F.lit(1)
    )
    assert "SortMergeJoin [_cube" in plan(
        sum_within_radius(points_df, points_df, 2, ["tracts"])
    )
