"""Backtest of each year's score against the following year's collateral denials."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractwise.functions.lending import OUTCOME_COUNT_COLUMNS, outcome_counts
from tractwise.functions.numbers import ratio, total
from tractwise.operators.ordering import with_running_totals, with_range_blocks
from tractwise.plans.marts.denials import TRACT_KEYS
from tractwise.sources.scratch import materialize


def score_backtest(yearly_scores: DataFrame, purchases: DataFrame) -> DataFrame:
    """Aggregate next-year outcomes by year and score decile, with the highest scores in decile 1.

    ``captured_share`` is the cumulative share of the scored tracts' next-year collateral denials
    through each decile. ``volume_captured_share`` is the baseline from ranking by volume alone.
    """
    previous_year = F.try_subtract("activity_year", F.lit(1)).alias("activity_year")
    next_year_outcomes = materialize(
        purchases.groupBy(*TRACT_KEYS, previous_year).agg(*outcome_counts())
    )
    ranking_metrics = F.array(
        "opportunity_score", F.col("total_applications").cast("double")
    )
    tracts = (
        yearly_scores.join(
            next_year_outcomes.select("activity_year").distinct(),
            "activity_year",
            "left_semi",
        )
        .join(next_year_outcomes, [*TRACT_KEYS, "activity_year"], "left")
        .select(
            "activity_year",
            *TRACT_KEYS,
            *OUTCOME_COUNT_COLUMNS,
            F.lit(1).alias("tracts"),
            F.posexplode(ranking_metrics).alias("by_volume", "merit"),
        )
    )
    partition_by = ["activity_year", "by_volume"]
    order_by = [F.desc("merit"), *TRACT_KEYS]
    ranked = with_running_totals(
        with_range_blocks(tracts, partition_by, order_by),
        partition_by,
        order_by,
        ["tracts"],
    )
    decile = F.expr("int(10 * (tracts_through - 1) div tracts_total + 1)").alias(
        "decile"
    )
    counts = [total(name).alias(f"next_{name}") for name in OUTCOME_COUNT_COLUMNS]
    deciles = ranked.groupBy(*partition_by, decile).agg(
        F.count("*").alias("tract_count"), *counts
    )

    window = Window.partitionBy(*partition_by)
    collateral_denials = F.sum("next_collateral_denials")
    captured_share = ratio(
        collateral_denials.over(window.orderBy("decile")),
        collateral_denials.over(window),
    )

    def pivot_metric(by_volume: int, name: str) -> Column:
        return F.max(F.when(F.col("by_volume") == by_volume, F.col(name)))

    metrics = deciles.withColumns(
        {
            "next_denial_rate": ratio("next_denials", "next_applications"),
            "captured_share": captured_share,
        }
    )
    metric_columns = [
        name for name in metrics.columns if name not in (*partition_by, "decile")
    ]
    return metrics.groupBy("activity_year", "decile").agg(
        *[pivot_metric(0, name).alias(name) for name in metric_columns],
        pivot_metric(1, "captured_share").alias("volume_captured_share"),
    )
