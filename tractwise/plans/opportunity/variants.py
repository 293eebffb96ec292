"""Variants of the opportunity score at different grains and for different peer groups."""

from dataclasses import astuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.operators.joins import with_previous_period
from tractwise.operators.ranking import with_approx_percent_ranks
from tractwise.plans.marts.denials import TRACT_KEYS, tract_denials
from tractwise.plans.marts.metros import join_metros
from tractwise.plans.marts.scoring import (
    METRIC_COLUMNS,
    RANK_COLUMNS,
    RANKED_METRICS,
    SCORE_DIGITS,
    DEFAULT_WEIGHTS,
    ScoreWeights,
    prepare_score_metrics,
    with_score,
)
from tractwise.sources.scratch import materialize


def within_metro_score(
    scores: DataFrame, metros: DataFrame, weights: ScoreWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Score each tract within its own metro, keeping its global score for comparison."""
    metrics = join_metros(scores, metros).select(
        "short_name",
        *TRACT_KEYS,
        *METRIC_COLUMNS,
        F.col("opportunity_score").alias("global_score"),
    )
    return with_score(materialize(metrics), ["short_name"], weights).select(
        "short_name",
        *TRACT_KEYS,
        *RANK_COLUMNS,
        F.col("opportunity_score").alias("metro_score"),
        "global_score",
    )


def yearly_opportunity_score(
    purchases: DataFrame,
    demographics: DataFrame,
    weights: ScoreWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Score each year independently and add each tract's score from the previous year."""
    keys = ["activity_year", *TRACT_KEYS]
    yearly_denials = tract_denials(
        purchases.filter(F.col("activity_year").isNotNull()), keys
    )
    metrics = prepare_score_metrics(yearly_denials, demographics, keys)
    scores = with_score(metrics, ["activity_year"], weights).select(
        *keys, "total_applications", "denial_rate", *RANK_COLUMNS, "opportunity_score"
    )
    lag_columns = {"opportunity_score": "previous_score"}
    return with_previous_period(
        materialize(scores), TRACT_KEYS, "activity_year", lag_columns
    )


def lender_tract_score(
    purchases: DataFrame,
    demographics: DataFrame,
    weights: ScoreWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Score each lender-tract pair against all others, regardless of its application count."""
    keys = ["lei", *TRACT_KEYS]
    lender_denials = tract_denials(
        purchases.filter(F.col("lei").isNotNull()), keys, minimum=1
    )
    scores = with_score(
        prepare_score_metrics(lender_denials, demographics, keys), weights=weights
    )
    return scores.select(
        *keys, "total_applications", *RANK_COLUMNS, "opportunity_score"
    )


def approx_opportunity_score(
    denials: DataFrame, demographics: DataFrame, weights: ScoreWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Compute the score from approximate ranks, avoiding the sorts and joins of exact ranking."""
    ranked = with_approx_percent_ranks(
        prepare_score_metrics(denials, demographics), RANKED_METRICS
    )
    score = sum(
        F.col(rank) * weight for rank, weight in zip(RANK_COLUMNS, astuple(weights))
    )
    return ranked.withColumn("opportunity_score", F.round(score, SCORE_DIGITS))
