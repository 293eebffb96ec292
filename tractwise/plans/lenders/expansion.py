"""Recommend to each lender high-scoring tracts from which it has never taken an application.

Uses nearest-neighbour collaborative filtering: lenders with similar footprints tend to suit the
same tracts. The results are identical to scoring the full cross join of lenders and tracts, but
pairs that cannot reach a lender's top k are pruned before scoring.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tractwise.functions.numbers import bit_length
from tractwise.operators.joins import join_null_safe, checkpoint_lookup, tiled_join
from tractwise.operators.ordering import with_running_totals, top_k, with_range_blocks
from tractwise.plans.lenders.competition import (
    find_closest_competitors,
    lender_presence,
)
from tractwise.plans.marts.denials import TRACT_KEYS
from tractwise.plans.marts.scoring import HIGH_SCORE_THRESHOLD, score_sort_order
from tractwise.sources.scratch import materialize

NUM_RECOMMENDATIONS = 10
NUM_SIMILAR_LENDERS = 20
# Possible values of a recommendation's basis, strongest first.
RECOMMENDATION_BASES = ("similar_lenders", "own_market", "any_market")
# Approximate number of (tract, lender) pairs in each vote aggregation bucket.
PAIRS_PER_BUCKET = 200_000

# Growth factor of the geometric bands used to compare tracts by lender count.
_BAND_FACTOR = 1.25
# Prevents rounding error from pruning a tract that ties with the k-th result.
_TOLERANCE = 1e-8
_TARGET_COLUMNS = (*TRACT_KEYS, "opportunity_score", "lenders")
_BUCKET_KEYS = ("msa_md", "district")
# Sentinel basis for a tract the lender has already entered. Sorts before every real basis.
_ALREADY_ENTERED = -1


def expansion_recommendations(
    scores: DataFrame,
    purchases: DataFrame,
    k: int = NUM_RECOMMENDATIONS,
    high_score: float = HIGH_SCORE_THRESHOLD,
    similar_lenders: int = NUM_SIMILAR_LENDERS,
    district_pairs: int = PAIRS_PER_BUCKET,
) -> DataFrame:
    """Return the top ``k`` tracts per lender, or fewer if it has fewer left to enter.

    Tracts are ranked by opportunity score times ``affinity``, the mean of two estimates of how
    well the tract suits the lender: the share of its similar lenders that lend there, and the
    probability that it would be among the tract's lenders given its share of that market.
    ``similar_lenders`` is the number of nearest neighbours the model uses.
    ``district_pairs`` sets the bucket size, which affects partitioning but never the results.
    """
    presence = materialize(lender_presence(purchases))
    high_scores = scores.where(F.col("opportunity_score") >= high_score)
    lender_counts = presence.groupBy("census_tract").agg(F.count("*").alias("lenders"))
    best_per_tract = top_k(high_scores, ["census_tract"], score_sort_order(), 1)
    targets = materialize(
        best_per_tract.select(*TRACT_KEYS, "opportunity_score").join(
            lender_counts, "census_tract"
        )
    )
    shares = materialize(_compute_market_shares(presence))
    bucketed_targets = checkpoint_lookup(_with_buckets(targets, district_pairs))
    target_presence = materialize(
        presence.drop("msa_md").join(bucketed_targets, "census_tract")
    )
    entered_counts = materialize(target_presence.groupBy("lei", "msa_md").count())

    market_affinity = -F.expm1(
        -F.coalesce("market_share", F.lit(0.0)) * F.col("lenders")
    )
    candidates = (
        aggregate_top_votes(
            _weight_similar_lenders(presence, similar_lenders),
            target_presence,
            shares,
            k,
        )
        .unionByName(_own_market_candidates(entered_counts, targets, shares, k))
        .unionByName(_any_market_candidates(entered_counts, targets, shares, k))
        .unionByName(_with_zero_vote(target_presence, _ALREADY_ENTERED))
        .groupBy("lei", *_TARGET_COLUMNS)
        .agg(F.min("basis").alias("basis"), F.sum("vote").alias("votes"))
        .where(F.col("basis") != _ALREADY_ENTERED)
        .join(shares, ["lei", "msa_md"], "left")
        .withColumn("affinity", F.round((F.col("votes") + market_affinity) / 2, 9))
    )
    sort_order = [
        (F.col("affinity") * F.col("opportunity_score")).desc(),
        *score_sort_order(),
    ]
    basis = F.get(F.lit(list(RECOMMENDATION_BASES)), "basis").alias("basis")
    return top_k(candidates, ["lei"], sort_order, k).select(
        "lei", "list_position", *TRACT_KEYS, "opportunity_score", "affinity", basis
    )


def aggregate_top_votes(
    neighbours: DataFrame, target_presence: DataFrame, shares: DataFrame, k: int
) -> DataFrame:
    """Sum ``vote`` for each lender's top ``k`` new tracts per bucket, including ties.

    ``target_presence`` pairs the target tracts with their lenders. All votes for a tract fall in
    the same bucket, so they are summed there without being expanded into rows. A tract is pruned
    only if ``k`` others rank above it.
    """
    target_presence = target_presence.fillna({"lends": False})
    active_lenders = target_presence.where("lends").select(
        *_BUCKET_KEYS, F.col("lei").alias("competitor_lei")
    )
    bucket_votes = materialize(
        tiled_join(active_lenders.distinct(), neighbours, ["competitor_lei"])
        .join(shares.select("lei", "msa_md", "market_share"), ["lei", "msa_md"], "left")
        .fillna({"market_share": 0})
    )

    # Nested so that it is pickled by value and executors do not need this package installed.
    def sum_bucket_votes(
        presence_pdf: pd.DataFrame, votes_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        tracts = presence_pdf.drop_duplicates("census_tract")[list(_TARGET_COLUMNS)]
        scores = tracts.opportunity_score.to_numpy(float)
        num_lenders = tracts.lenders.to_numpy()
        tract_idx = pd.factorize(presence_pdf.census_tract)[0]
        lends = presence_pdf.lends.to_numpy()
        rows_by_lei = presence_pdf.groupby("lei").indices
        tracts_by_lei = {
            lei: tract_idx[rows[lends[rows]]] for lei, rows in rows_by_lei.items()
        }
        neighbour_leis = votes_pdf.competitor_lei.to_numpy()
        vote_weights = votes_pdf.vote.to_numpy()
        market_shares = votes_pdf.market_share.to_numpy()
        leis, selected_idx, vote_totals = [], [], []
        for lei, rows in votes_pdf.groupby("lei").indices.items():
            neighbour_tracts = [
                tracts_by_lei[neighbour] for neighbour in neighbour_leis[rows]
            ]
            weights = np.repeat(vote_weights[rows], list(map(len, neighbour_tracts)))
            votes = np.bincount(np.concatenate(neighbour_tracts), weights, len(tracts))
            votes[tract_idx[rows_by_lei.get(lei, [])]] = 0
            voted_idx = np.flatnonzero(votes > 0)
            if len(voted_idx) > k:
                rank_scores = (
                    votes[voted_idx]
                    - np.expm1(-market_shares[rows[0]] * num_lenders[voted_idx])
                ) * scores[voted_idx]
                voted_idx = voted_idx[
                    rank_scores >= np.partition(rank_scores, -k)[-k] - _TOLERANCE
                ]
            leis += [lei] * len(voted_idx)
            selected_idx += voted_idx.tolist()
            vote_totals += votes[voted_idx].tolist()
        return tracts.iloc[selected_idx].assign(
            lei=np.array(leis, object), basis=0, vote=vote_totals
        )

    cogrouped = target_presence.groupBy(*_BUCKET_KEYS).cogroup(
        bucket_votes.groupBy(*_BUCKET_KEYS)
    )
    return cogrouped.applyInPandas(
        sum_bucket_votes, _with_zero_vote(target_presence, basis=0).schema
    )


def _with_buckets(targets: DataFrame, pairs_per_bucket: int) -> DataFrame:
    """Hash each market's tracts into ``district`` buckets of about ``pairs_per_bucket`` pairs."""
    bucket_counts = targets.groupBy("msa_md").agg(
        F.ceil(F.sum("lenders") / pairs_per_bucket).alias("districts")
    )
    joined = join_null_safe(targets, checkpoint_lookup(bucket_counts), ["msa_md"])
    return joined.select(
        *_TARGET_COLUMNS,
        F.pmod(F.xxhash64("census_tract"), "districts").alias("district"),
    )


def _compute_market_shares(presence: DataFrame) -> DataFrame:
    """Count each lender's ``tracts`` per market and its share of the total over all lenders."""
    tract_counts = presence.groupBy("lei", "msa_md").agg(F.count("*").alias("tracts"))
    market_totals = checkpoint_lookup(presence.groupBy("msa_md").count())
    share = (F.col("tracts") / F.col("count")).alias("market_share")
    return tract_counts.join(market_totals, "msa_md").select(
        *tract_counts.columns, share
    )


def _weight_similar_lenders(presence: DataFrame, num_neighbours: int) -> DataFrame:
    """Return each lender's nearest neighbours, with their normalized overlap as ``vote``."""
    neighbours = find_closest_competitors(presence, num_neighbours)
    weight = F.col("overlap") / F.sum("overlap").over(Window.partitionBy("lei"))
    return materialize(neighbours.select("lei", "competitor_lei", weight.alias("vote")))


def _own_market_candidates(
    entered_counts: DataFrame, targets: DataFrame, shares: DataFrame, k: int
) -> DataFrame:
    """Return the tracts in each lender's markets that could reach its top ``k`` without votes.

    Regardless of market share, a tract is dominated by every tract in its market with a better
    score and more lenders. Running totals count those in higher bands, avoiding a self-join.
    """
    band = F.floor(F.log(_BAND_FACTOR, "lenders"))
    banded = targets.withColumn(
        "band", F.explode(F.sequence(F.lit(0), band))
    ).withColumn("fuller", (F.col("band") < band).cast("int"))
    group_keys = ["msa_md", "band"]
    blocked = with_range_blocks(banded, group_keys, score_sort_order())
    ranked = with_running_totals(
        blocked, group_keys, score_sort_order(), ["fuller"]
    ).where("fuller = 0")
    tracts = ranked.selectExpr(*_TARGET_COLUMNS, "fuller_through + 1 as best_place")
    lenders = shares.join(entered_counts, ["lei", "msa_md"], "left")
    return _candidates_within_rank(lenders, tracts, ["msa_md"], k, basis=1)


def _any_market_candidates(
    entered_counts: DataFrame, targets: DataFrame, shares: DataFrame, k: int
) -> DataFrame:
    """Return the top-scoring tracts overall, as a fallback when too few have any affinity."""
    blocked = with_range_blocks(
        targets.withColumn("tracts", F.lit(1)), [], score_sort_order()
    )
    ranked = with_running_totals(blocked, [], score_sort_order(), ["tracts"])
    tracts = ranked.selectExpr(*_TARGET_COLUMNS, "tracts_through as best_place")
    entered_totals = entered_counts.groupBy("lei").agg(F.sum("count").alias("count"))
    lenders = shares.select("lei").distinct().join(entered_totals, "lei", "left")
    return _candidates_within_rank(lenders, tracts, [], k, basis=2)


def _candidates_within_rank(
    lenders: DataFrame, tracts: DataFrame, join_keys: list[str], k: int, basis: int
) -> DataFrame:
    """Join lenders to tracts with ``best_place`` at most ``k`` plus their entered ``count``."""
    max_rank = F.coalesce("count", F.lit(0)) + k
    depths = F.explode(F.sequence(F.lit(1), bit_length(max_rank))).alias("depth")
    lenders_by_depth = lenders.select(
        "lei", *join_keys, max_rank.alias("reach"), depths
    )
    tracts_by_depth = tracts.withColumn("depth", bit_length("best_place"))
    pairs = tiled_join(tracts_by_depth, lenders_by_depth, [*join_keys, "depth"]).where(
        "best_place <= reach"
    )
    return _with_zero_vote(pairs, basis)


def _with_zero_vote(pairs: DataFrame, basis: int) -> DataFrame:
    return pairs.selectExpr("lei", *_TARGET_COLUMNS, f"{basis} as basis", "0d as vote")
