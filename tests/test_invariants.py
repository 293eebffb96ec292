"""Tests for invariants that the marts and reports must satisfy for any input."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, to_sorted_tuples
from tractwise.functions.lending import DENIAL_REASONS
from tractwise.plans.marts.denials import tract_denials
from tractwise.plans.marts.scoring import RANK_COLUMNS, opportunity_score
from tractwise.plans.marts.staging import STAGING_INPUT_COLUMNS, stage_applications
from tractwise.plans.opportunity.demand import unmet_demand
from tractwise.plans.quality.attrition import staging_funnel


def test_tract_counts_reconcile_with_totals(data):
    mart = data.denials.toArrow().to_pandas()
    sum_by_race = mart.minority_collateral_denials + mart.white_collateral_denials
    sum_by_reason = mart[[reason.column for reason in DENIAL_REASONS]].sum(axis=1)

    assert (mart.total_denials + mart.total_originated == mart.total_applications).all()
    assert (mart.minority_denials + mart.white_denials == mart.total_denials).all()
    assert (sum_by_race == mart.collateral_denials).all()
    assert (sum_by_reason <= mart.total_denials).all()


def test_ranks_and_scores_are_between_zero_and_one(data):
    values = (
        data.scores.select(*RANK_COLUMNS, "opportunity_score").toArrow().to_pandas()
    )
    assert ((values >= 0) & (values <= 1)).all(axis=None)


def test_staging_funnel_accounts_for_every_application(data):
    raw_df = data.table("applications")
    funnel = (
        staging_funnel(raw_df, data.lookup, data.demographics).toArrow().to_pandas()
    )
    (scored_count,) = data.scores.agg(F.sum("total_applications")).first()

    assert funnel.applications.sum() == raw_df.count()
    assert funnel[funnel.fate == "scored"].applications.sum() == scored_count


def test_scores_need_only_staging_columns_in_any_order_and_partitioning(
    untidy, many_blocks
):
    raw_df = (
        untidy.table("applications")
        .select(*reversed(STAGING_INPUT_COLUMNS))
        .repartition(7)
    )
    denials_df = tract_denials(stage_applications(raw_df, untidy.lookup))
    assert_same_rows(
        opportunity_score(denials_df, untidy.demographics.repartition(3)), untidy.scores
    )


def test_results_are_unchanged_after_losing_all_shuffle_output(
    spark, untidy, many_blocks
):
    demand_df = unmet_demand(untidy.scores, untidy.purchases, untidy.metros)
    expected_rows = to_sorted_tuples(demand_df)
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert to_sorted_tuples(demand_df) == expected_rows != []
