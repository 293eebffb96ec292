"""Sensitivity of tract scores and ranks to the choice of weights and to sampling error."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.functions import array_literal
from tractwise.functions.numbers import integer_divide
from tractwise.operators.joins import checkpoint_lookup
from tractwise.operators.ordering import BLOCK_COLUMN, with_running_totals, top_k
from tractwise.operators.ranking import with_rank_counts
from tractwise.operators.reshaping import get_shuffle_partitions, repartition_for_fanout
from tractwise.operators.sampling import poisson_draws
from tractwise.plans.marts import scoring
from tractwise.plans.marts.denials import (
    MIN_APPLICATIONS,
    TRACT_KEYS,
    count_outcomes,
    denial_rates,
)
from tractwise.plans.marts.metros import join_metros
from tractwise.sources.scratch import materialize

NUM_REPLICATES = 200
CONFIDENCE_LEVEL = 0.95

# All combinations of four positive weights, in tenths, that sum to one.
_WEIGHT_GRID = [
    weights for weights in product(range(1, 10), repeat=4) if sum(weights) == 10
]
# With weights in tenths, n tracts span 10 * n points, so a block holds a few thousand tracts.
_POINTS_PER_BLOCK = 50_000


def score_weight_sensitivity(
    denials: DataFrame,
    demographics: DataFrame,
    metros: DataFrame,
    top: int = scoring.TOP_TRACTS,
) -> DataFrame:
    """Return each tract's best, worst and baseline metro rank over all 84 weightings in tenths.

    Weighted ranks are compared as integers, so ties are exact. Tracts with the same four ranks
    always tie, so they are aggregated into one row before the weightings are applied.
    """
    rank_columns = [f"{name}_below" for name in scoring.METRIC_COLUMNS]
    ranked = with_rank_counts(
        scoring.prepare_score_metrics(denials, demographics), scoring.METRIC_COLUMNS
    )
    tracts = materialize(
        join_metros(ranked, metros).select("short_name", *TRACT_KEYS, *rank_columns)
    )
    group_keys = ["short_name", *rank_columns]

    weightings = array_literal(_WEIGHT_GRID, "array<array<int>>")
    weighted = (
        repartition_for_fanout(
            tracts.groupBy(*group_keys).agg(F.count("*").alias("tracts")), *rank_columns
        )
        .select("*", F.posexplode(weightings).alias("weighting", "parts"))
        .withColumn(
            "points",
            scoring.weighted_rank_sum(
                [F.col("parts")[i] for i in range(len(rank_columns))]
            ),
        )
        .withColumn(
            BLOCK_COLUMN, integer_divide(F.col("points"), F.lit(_POINTS_PER_BLOCK))
        )
    )
    metro_rank = F.col("tracts_total") - F.col("tracts_through") + 1
    baseline_index = _WEIGHT_GRID.index(tuple(scoring.DEFAULT_WEIGHTS.whole_parts()))
    rank_stats = (
        with_running_totals(
            weighted, ["short_name", "weighting"], ["points"], ["tracts"]
        )
        .groupBy(*group_keys)
        .agg(
            F.max(F.when(F.col("weighting") == baseline_index, metro_rank)).alias(
                "base_place"
            ),
            F.min(metro_rank).alias("best_place"),
            F.max(metro_rank).alias("worst_place"),
            F.count_if(metro_rank <= top).cast("int").alias("times_in_top"),
        )
    )
    return tracts.join(checkpoint_lookup(rank_stats), group_keys).drop(*rank_columns)


def score_bootstrap_intervals(
    purchases: DataFrame,
    demographics: DataFrame,
    metros: DataFrame,
    num_replicates: int = NUM_REPLICATES,
    confidence: float = CONFIDENCE_LEVEL,
    top: int = scoring.TOP_TRACTS,
    seed: int = 0,
) -> DataFrame:
    """Bootstrap a score confidence interval and top-k probability per metro and scored tract.

    Each replicate resamples the applications, reapplies the minimum application threshold and
    rescores all tracts. ``scored_share`` is the fraction of replicates in which the tract met the
    threshold, and ``score_low`` and ``score_high`` are percentiles over those replicates.
    ``top_probability`` is the fraction of all replicates in which it was among the ``top``
    highest-scoring tracts of its metro.
    """
    metrics = resample_tract_metrics(purchases, demographics, num_replicates, seed)
    scores = scoring.with_score(metrics, ["replicate"])

    # Pack each score and its replicate index into one integer, so a tract fits in one compact row.
    score = F.col("opportunity_score")
    scale = 10**scoring.SCORE_DIGITS
    series = F.col("series")
    is_resample = F.col("replicate") > 0
    packed = F.rint(score * scale).cast("bigint") * (num_replicates + 1) + F.col(
        "replicate"
    )
    scores_by_tract = scores.groupBy(*TRACT_KEYS).agg(
        F.max(F.when(~is_resample, score)).alias("opportunity_score"),
        F.sort_array(F.collect_list(F.when(is_resample, packed))).alias("series"),
    )
    tracts = join_metros(materialize(scores_by_tract), checkpoint_lookup(metros))

    def unpack_score(entry: Column) -> Column:
        return integer_divide(entry, F.lit(num_replicates + 1)) / scale

    def percentile(fraction: float) -> Column:
        position = (F.size(series) - 1) * fraction
        low_idx = F.floor(position).cast("int")
        high_idx = F.ceil(position).cast("int")
        low = unpack_score(F.get(series, low_idx))
        high = unpack_score(F.get(series, high_idx))
        return F.when(low == high, low).otherwise(
            (high_idx - position) * low + (position - low_idx) * high
        )

    # Prune before ranking: if k tracts reach a score in every replicate, no lower score is top-k.
    min_scores = tracts.filter(F.size(series) == num_replicates).select(
        "short_name", unpack_score(F.get(series, 0)).alias("floor")
    )
    cutoffs = top_k(min_scores, ["short_name"], [F.desc("floor")], top).filter(
        f"list_position = {top}"
    )
    candidates = (
        tracts.join(checkpoint_lookup(cutoffs), "short_name", "left")
        .select("short_name", *TRACT_KEYS, "floor", F.explode(series).alias("entry"))
        .withColumn("opportunity_score", unpack_score(F.col("entry")))
        .filter(F.col("floor").isNull() | (score >= F.col("floor")))
        .withColumn("replicate", F.col("entry") % (num_replicates + 1))
    )
    probabilities = (
        top_k(candidates, ["replicate", "short_name"], scoring.score_sort_order(), top)
        .groupBy("short_name", *TRACT_KEYS)
        .agg((F.count("*") / num_replicates).alias("top_probability"))
    )
    tail_probability = (1 - confidence) / 2
    intervals = tracts.filter(score.isNotNull()).select(
        "short_name",
        *TRACT_KEYS,
        score,
        percentile(tail_probability).alias("score_low"),
        percentile(1 - tail_probability).alias("score_high"),
        (F.size(series) / num_replicates).alias("scored_share"),
    )
    return intervals.join(probabilities, ["short_name", *TRACT_KEYS], "left").fillna(
        {"top_probability": 0}
    )


def resample_tract_metrics(
    purchases: DataFrame, demographics: DataFrame, num_replicates: int, seed: int
) -> DataFrame:
    """Compute the four score metrics per tract and ``replicate``; replicate 0 is the observed data.

    Uses the Poisson bootstrap, which gives each application a Poisson(1) weight. The metrics
    depend only on a tract's three outcome counts, and a sum of Poisson weights is also Poisson,
    so the counts are sampled directly and the applications are scanned only once.
    """
    outcomes = {
        "originated": F.col("total_originated"),
        "collateral_denials": F.col("collateral_denials"),
        "other_denials": F.col("total_denials") - F.col("collateral_denials"),
    }
    tracts = (
        count_outcomes(purchases)
        .join(demographics, "census_tract")
        .withColumns(outcomes)
    )

    def sample_counts(name: str) -> Column:
        resampled = poisson_draws(name, num_replicates, seed, *TRACT_KEYS, F.lit(name))
        return F.array_prepend(resampled, F.col(name))

    exploded_draws = F.posexplode(F.arrays_zip(*outcomes)).alias("replicate", "drawn")
    tracts = materialize(tracts.select(*TRACT_KEYS, "minority_pct", *outcomes))
    # Ranking counts values per minority_pct range, so range-partition to keep few ranges per task.
    counts = materialize(
        tracts.repartitionByRange(
            get_shuffle_partitions(tracts), "minority_pct", *TRACT_KEYS
        )
        .sortWithinPartitions("minority_pct")
        .withColumns({name: sample_counts(name) for name in outcomes})
        .select(*TRACT_KEYS, "minority_pct", exploded_draws)
        .select("replicate", *TRACT_KEYS, "minority_pct", "drawn.*")
    )
    return (
        counts.withColumn(
            "total_denials", F.col("collateral_denials") + F.col("other_denials")
        )
        .withColumn("total_applications", F.col("total_denials") + F.col("originated"))
        .filter(F.col("total_applications") >= MIN_APPLICATIONS)
        .withColumns(denial_rates())
        .select("replicate", *TRACT_KEYS, *scoring.METRIC_COLUMNS)
    )
