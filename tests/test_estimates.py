"""Test sketches, sampling, bootstrapping and recommendations against exact or brute-force results."""

import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.building import make_df
from tests.comparing import (
    assert_same_rows,
    run_named_query,
    run_named_sql,
    to_sorted_tuples,
)
from tractwise.plans.lenders import queries as lenders
from tractwise.plans.lenders.expansion import expansion_recommendations
from tractwise.plans.marts.scoring import RANKED_METRICS
from tractwise.plans.opportunity import queries as opportunity
from tractwise.plans.opportunity import stability
from tractwise.plans.summaries import queries as summaries
from tractwise.plans.summaries.review import sample_denials_for_review

TRACT_KEYS = ["census_tract", "msa_md"]


def test_approx_scores_are_within_tolerance_of_exact_scores(data):
    exact = run_named_sql("opportunity_score", data).set_index(TRACT_KEYS).sort_index()
    approx = (
        run_named_query(opportunity.approx_opportunity_score, data)
        .set_index(TRACT_KEYS)
        .sort_index()
    )

    assert approx.index.equals(exact.index)
    assert (approx.opportunity_score - exact.opportunity_score).abs().max() <= 0.006
    for rank_col, metric_col in RANKED_METRICS.items():
        assert approx[metric_col].equals(exact[metric_col])
        assert (approx[rank_col] - exact[rank_col]).abs().max() <= 0.005
        assert approx.sort_values(metric_col, na_position="first")[
            rank_col
        ].is_monotonic_increasing
        assert approx.groupby(metric_col)[rank_col].nunique().max() == 1


def test_approx_loan_quantiles_are_observed_amounts_within_rank_error(data):
    keys = ["msa_md", "race_group", "action_taken"]
    groups = (
        run_named_sql("purchases", data)
        .dropna(subset="loan_amount")
        .groupby(keys)
        .loan_amount
    )
    estimates = run_named_query(summaries.approx_loan_quantiles, data).set_index(keys)

    assert len(estimates) == groups.ngroups
    for key, amounts in groups:
        row = estimates.loc[key]
        assert row.applications == len(amounts)
        assert (row.min_amount, row.max_amount) == (amounts.min(), amounts.max())
        for percentile in (10, 50, 90, 99):
            estimate = row[f"amount_p{percentile}"]
            assert (amounts == estimate).any()
            assert (amounts < estimate).mean() - 0.005 <= percentile / 100
            assert (amounts <= estimate).mean() + 0.005 >= percentile / 100


def test_lender_reach_approximates_distinct_tract_count(data):
    keys = ["lei", "activity_year"]
    purchases = run_named_sql("purchases", data).dropna(subset=[*keys, "census_tract"])
    exact = (
        pd.concat([purchases, purchases.assign(activity_year=0)])
        .groupby(keys)
        .census_tract
    )
    estimates = run_named_query(summaries.approx_lender_reach, data)
    estimates = estimates.fillna(0).set_index(keys).sort_index()

    assert list(estimates.applications.items()) == list(exact.size().items())
    assert np.allclose(estimates.tract_estimate, exact.nunique(), rtol=0.02)


def test_review_sample_draws_denials_without_replacement(data):
    strata_cols = ["lei", "race_group"]
    detail_cols = [
        *strata_cols,
        "activity_year",
        "census_tract",
        "msa_md",
        "loan_amount",
    ]
    denials = (
        run_named_sql("purchases", data)
        .query("is_collateral_denial")
        .dropna(subset="lei")
    )
    sampled = run_named_query(summaries.review_sample, data)

    stratum_sizes = denials.groupby(strata_cols).size()
    assert sampled.groupby(strata_cols).ngroups == len(stratum_sizes)
    for key, rows in sampled.groupby(strata_cols):
        assert sorted(rows.draw_number) == list(
            range(1, min(stratum_sizes[key], 20) + 1)
        )
        assert set(rows.stratum_size) == {stratum_sizes[key]}
        assert rows.sample_weight.sum() == pytest.approx(stratum_sizes[key])
    sample_counts, population_counts = (
        rows.value_counts(detail_cols, dropna=False).reset_index()
        for rows in (sampled, denials)
    )
    joined_counts = sample_counts.merge(population_counts, on=detail_cols, how="left")
    assert (joined_counts.count_x <= joined_counts.count_y).all()


def test_review_sample_depends_on_seed_but_not_row_order(untidy):
    baseline_df = sample_denials_for_review(untidy.purchases, size=3, seed=1)
    reordered_df = untidy.purchases.repartition(5).sortWithinPartitions(
        F.desc("income")
    )
    assert_same_rows(
        sample_denials_for_review(reordered_df, size=3, seed=1), baseline_df
    )
    assert to_sorted_tuples(
        sample_denials_for_review(untidy.purchases, size=3, seed=2)
    ) != to_sorted_tuples(baseline_df)


def compute_weighted_scores(
    applications: pd.DataFrame, weights: np.ndarray
) -> pd.Series:
    """Return each tract's opportunity score, using ``weights`` as application frequency weights."""
    weighted = applications.assign(
        n=weights,
        d=weights * applications.is_denied,
        c=weights * applications.is_collateral_denial,
    )
    tracts = weighted.groupby(TRACT_KEYS).agg(
        {"n": "sum", "d": "sum", "c": "sum", "minority_pct": "max"}
    )
    tracts = tracts[tracts.n >= 10]
    metrics = pd.concat(
        [tracts.d / tracts.n, tracts.c / tracts.d, tracts.n, tracts.minority_pct],
        axis=1,
    )
    ranks = (metrics.rank(method="min", na_option="top") - 1) / (len(tracts) - 1)
    return ranks.dot([0.3, 0.3, 0.2, 0.2]).round(3).rename("score")


def test_bootstrap_matches_row_level_resampling(untidy):
    replicates, top_n = 600, 5
    rows = run_named_sql("purchases", untidy).merge(
        run_named_sql("staged_demographics", untidy)
    )
    rows = rows[[*TRACT_KEYS, "is_denied", "is_collateral_denial", "minority_pct"]]
    draws = np.random.default_rng(0).multinomial(
        len(rows), [1 / len(rows)] * len(rows), replicates
    )
    scores = pd.concat(
        {n: compute_weighted_scores(rows, draw) for n, draw in enumerate(draws)},
        names=["replicate"],
    )
    metro_scores = scores.reset_index().merge(run_named_sql("metros", untidy))
    ranks = metro_scores.groupby(["replicate", "short_name"]).score.rank(
        "first", ascending=False
    )
    metro_scores["is_top"] = ranks <= top_n
    by_tract = metro_scores.groupby(["short_name", *TRACT_KEYS])

    result = stability.score_bootstrap_intervals(
        untidy.purchases, untidy.demographics, untidy.metros, replicates, top=top_n
    )
    mart_df = untidy.scores.join(untidy.metros, "msa_md")
    assert_same_rows(
        *(
            df.select("short_name", *TRACT_KEYS, "opportunity_score")
            for df in (result, mart_df)
        )
    )
    result = result.toArrow().to_pandas().set_index(["short_name", *TRACT_KEYS])
    expected = {
        "score_low": by_tract.score.quantile(0.025),
        "score_high": by_tract.score.quantile(0.975),
        "scored_share": by_tract.size() / replicates,
        "top_probability": by_tract.is_top.sum() / replicates,
    }
    for column, values in expected.items():
        errors = (result[column] - values.loc[result.index]).abs()
        assert errors.mean() < 0.025 and errors.max() < 0.12, column


def test_resampling_is_deterministic_regardless_of_row_order(untidy):
    reordered_df = untidy.purchases.repartition(3)
    assert_same_rows(
        stability.resample_tract_metrics(reordered_df, untidy.demographics, 5, seed=7),
        stability.resample_tract_metrics(
            untidy.purchases, untidy.demographics, 5, seed=7
        ),
    )


def test_recommends_up_to_ten_new_high_scoring_tracts_per_lender(data):
    high_scoring = set(
        run_named_sql("opportunity_score", data)
        .query("opportunity_score >= 0.6")
        .census_tract
    )
    tracts_by_lender = (
        run_named_sql("purchases", data).groupby("lei").census_tract.agg(set)
    )
    recommendations = run_named_query(lenders.lender_expansion_recommendations, data)

    assert recommendations.affinity.between(0, 1).all()
    for lei, tracts in tracts_by_lender.items():
        rows = recommendations[recommendations.lei == lei].sort_values("list_position")
        assert list(rows.list_position) == list(
            range(1, min(10, len(high_scoring - tracts)) + 1)
        )
        assert (
            rows.census_tract.is_unique
            and set(rows.census_tract) <= high_scoring - tracts
        )
        assert (rows.affinity * rows.opportunity_score).is_monotonic_decreasing


def test_recommendations_beat_top_score_baseline_on_holdout(sample):
    is_holdout = F.pmod(F.xxhash64("lei", "census_tract"), F.lit(5)) == 0
    holdout_pairs = set(
        to_sorted_tuples(
            sample.purchases.where(is_holdout).select("lei", "census_tract")
        )
    )
    train_df = sample.purchases.where(~is_holdout)
    train_pairs = set(to_sorted_tuples(train_df.select("lei", "census_tract")))
    recommended_pairs = to_sorted_tuples(
        expansion_recommendations(sample.scores, train_df).select("lei", "census_tract")
    )

    ranked = run_named_sql("opportunity_score", sample).sort_values(
        "opportunity_score", ascending=False
    )
    baseline_pairs = [
        pair
        for lei in {lei for lei, _ in recommended_pairs}
        for pair in [
            (lei, tract)
            for tract in ranked.census_tract
            if (lei, tract) not in train_pairs
        ][:10]
    ]
    assert len(holdout_pairs.intersection(recommended_pairs)) > 1.5 * len(
        holdout_pairs.intersection(baseline_pairs)
    )


@pytest.mark.parametrize("k", [10, 30])
def test_recommendations_match_brute_force_scoring(spark, k):
    rng = random.Random(0)
    tracts = {f"t{n:03d}": (1 + n % 2, 0.99 - n // 3 * 0.005) for n in range(150)}
    portfolios = {
        f"local {n}": set(rng.sample(list(tracts)[n % 2 :: 2], 4)) for n in range(30)
    }
    portfolios |= {"giant": set(list(tracts)[20:]), "tiny": {"t020"}}
    # The lowest-scoring tract has the most lenders, through lenders that only deny there.
    denied_tracts = {f"refuser {n}": {"t149"} for n in range(40)} | {
        "newcomer": {"t001"}
    }
    rows = [
        (lei, tract_id, tracts[tract_id][0], 1 if lei in portfolios else 3)
        for lei, tract_ids in (portfolios | denied_tracts).items()
        for tract_id in tract_ids
    ]
    lender_counts = Counter(row[1] for row in rows)
    market_sizes = Counter(row[2] for row in rows)

    def brute_force_top_k(lei: str, active_tracts: set[str]) -> list[str]:
        own_tracts = portfolios.get(lei, set())
        jaccard = {
            other: len(own_tracts & portfolio) / len(own_tracts | portfolio)
            for other, portfolio in portfolios.items()
        }
        candidates = [
            (-similarity, other)
            for other, similarity in jaccard.items()
            if other != lei and similarity
        ]
        neighbours = sorted(candidates)[:20]
        tracts_per_market = Counter(tracts[tract_id][0] for tract_id in active_tracts)

        def sort_key(tract_id: str) -> tuple:
            market, score = tracts[tract_id]
            votes = sum(
                v / sum(v for v, _ in neighbours)
                for v, other in neighbours
                if tract_id in portfolios[other]
            )
            entry_probability = -math.expm1(
                -tracts_per_market[market]
                / market_sizes[market]
                * lender_counts[tract_id]
            )
            return -round((votes + entry_probability) / 2, 9) * score, -score, tract_id

        return sorted(lender_counts.keys() - active_tracts, key=sort_key)[:k]

    scores = [(tract_id, *attributes) for tract_id, attributes in tracts.items()]
    recommendations_df = expansion_recommendations(
        make_df(
            spark,
            "census_tract string, msa_md bigint, opportunity_score double",
            scores,
        ),
        make_df(
            spark,
            "lei string, census_tract string, msa_md bigint, action_taken bigint",
            rows,
        ),
        k,
    )
    assert to_sorted_tuples(
        recommendations_df.select("lei", "list_position", "census_tract")
    ) == [
        (lei, rank, tract_id)
        for lei, active_tracts in sorted((portfolios | denied_tracts).items())
        for rank, tract_id in enumerate(brute_force_top_k(lei, active_tracts), 1)
    ]
    assert brute_force_top_k("newcomer", {"t001"})[0] == "t149"
