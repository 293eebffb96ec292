"""Opportunity score: a weighted mean of four percent ranks.

A tract scores high when it has high application volume, a high denial rate, a high share of
collateral denials and a high minority population share.
"""

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.functions.numbers import round_fraction
from tractwise.operators.ranking import with_rank_counts, percent_rank
from tractwise.plans.marts.denials import BREAKDOWN_COLUMNS, RATE_COLUMNS, TRACT_KEYS
from tractwise.sources.scratch import materialize

# Maps each rank column to the metric it ranks. Volume is conceptually log-scaled, but the log
# transform is monotonic and would not change the ranks.
RANKED_METRICS = {
    "denial_rate_rank": "denial_rate",
    "collateral_rank": "collateral_denial_pct",
    "volume_rank": "total_applications",
    "minority_rank": "minority_pct",
}
RANK_COLUMNS = tuple(RANKED_METRICS)
METRIC_COLUMNS = tuple(RANKED_METRICS.values())
SCORE_DIGITS = 3
# Minimum score for a tract to count as a market entry candidate.
HIGH_SCORE_THRESHOLD = 0.6
# Number of tracts in each metro's shortlist.
TOP_TRACTS = 50
TRACT_PROFILE_COLUMNS = (
    "total_population",
    "median_household_income",
    "median_home_value",
    "minority_pct",
    "state_abbr",
    "tract_name",
)


@dataclass(frozen=True)
class ScoreWeights:
    """Weight of each rank in the score. Weights must be non-negative and sum to 1."""

    denial_rate: float = 0.30
    collateral: float = 0.30
    volume: float = 0.20
    minority: float = 0.20

    def __post_init__(self):
        if min(self._fractions()) < 0 or sum(self._fractions()) != 1:
            raise ValueError(
                f"weights must not be negative and must add up to 1: {self}"
            )

    def whole_parts(self) -> list[int]:
        """Return the weights scaled to the smallest integers with the same proportions."""
        common_denominator = math.lcm(
            *(weight.denominator for weight in self._fractions())
        )
        return [int(weight * common_denominator) for weight in self._fractions()]

    def _fractions(self) -> list[Fraction]:
        return [Fraction(weight).limit_denominator(1000) for weight in astuple(self)]


DEFAULT_WEIGHTS = ScoreWeights()


def join_demographics(
    denials: DataFrame, demographics: DataFrame, keys: Sequence[str] = TRACT_KEYS
) -> DataFrame:
    """Inner join the denial mart to tract demographics. Tract IDs must match exactly."""
    return denials.join(demographics, "census_tract").select(
        *keys,
        "total_applications",
        *RATE_COLUMNS,
        *BREAKDOWN_COLUMNS,
        *TRACT_PROFILE_COLUMNS,
    )


def prepare_score_metrics(
    denials: DataFrame, demographics: DataFrame, keys: Sequence[str] = TRACT_KEYS
) -> DataFrame:
    """Materialize the keys and four score metrics from ``join_demographics`` for ranking."""
    joined = join_demographics(denials, demographics, keys)
    return materialize(
        joined.select(*keys, "total_applications", *RATE_COLUMNS, "minority_pct")
    )


def weighted_rank_sum(integer_weights: Sequence[int | Column]) -> Column:
    """Return the weighted rank sum, scaled to an exact integer, for ``with_rank_counts`` output."""
    return sum(
        F.col(f"{metric}_below") * weight
        for metric, weight in zip(METRIC_COLUMNS, integer_weights)
    )


def with_score(
    metrics: DataFrame,
    partition_by: Sequence[str] = (),
    weights: ScoreWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Add the four ranks and ``opportunity_score``, ranking within each ``partition_by`` group.

    Null metrics rank lowest, so tracts with no denials still get a score. ``metrics`` is
    scanned twice.
    """
    rank_denominator = F.greatest(F.col("group_rows") - 1, F.lit(1))
    integer_weights = weights.whole_parts()
    score = round_fraction(
        weighted_rank_sum(integer_weights),
        rank_denominator * sum(integer_weights),
        SCORE_DIGITS,
    )
    return with_rank_counts(metrics, METRIC_COLUMNS, partition_by).select(
        *metrics.columns,
        *[percent_rank(metric).alias(rank) for rank, metric in RANKED_METRICS.items()],
        score.alias("opportunity_score"),
    )


def opportunity_score(
    denials: DataFrame, demographics: DataFrame, weights: ScoreWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Build the score mart, ranking tracts globally across all metros."""
    return with_score(
        materialize(join_demographics(denials, demographics)), weights=weights
    )


def score_sort_order() -> list[Column]:
    """Return the standard sort order: score descending, then tract keys for deterministic ties."""
    return [F.desc("opportunity_score"), *map(F.asc, TRACT_KEYS)]
