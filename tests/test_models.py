"""Tests that validate fitted models against brute-force NumPy fits or held-out outcomes."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.building import make_application, make_denied_application, make_df, market
from tests.comparing import (
    assert_same_rows,
    run_named_query,
    run_named_sql,
    to_sorted_tuples,
)
from tractwise.plans.marts.scoring import RANK_COLUMNS
from tractwise.plans.modelling import denial_risk, queries, rank_structure
from tractwise.schemas import build_ddl

RANKS = list(RANK_COLUMNS)
RANKED_TRACTS_SCHEMA = (
    f"census_tract string, msa_md bigint, {build_ddl(RANKS, 'double')}"
)


def area_under_curve(outcomes: pd.Series, predictions: pd.Series) -> float:
    positives = outcomes.sum()
    negatives = (~outcomes).sum()
    rank_sum = predictions.rank()[outcomes].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def reference_kmeans_cost(points: np.ndarray, seed: int) -> float:
    centroids = np.random.default_rng(seed).choice(points, 6, replace=False)
    for _ in range(200):
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        labels = distances.argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in set(labels)]
        )
    return distances.min(axis=1).sum()


def test_denial_risk_is_calibrated_and_beats_debt_ratio_baseline_on_holdout_year(
    sample,
):
    purchases = run_named_sql("purchases", sample).fillna(
        {"debt_to_income_ratio": "unknown"}
    )
    training = purchases[purchases.activity_year < 2023]
    scored = run_named_query(queries.denial_risk_model, sample)

    denial_rates = training.groupby("debt_to_income_ratio").is_denied.mean()
    baseline = scored.debt_to_income_ratio.fillna("unknown").map(denial_rates)
    assert len(scored) == (purchases.activity_year == 2023).sum()
    assert scored.denial_probability.between(0, 1).all()
    assert scored.denial_probability.mean() == pytest.approx(
        training.is_denied.mean(), abs=0.03
    )
    assert area_under_curve(
        scored.is_denied, scored.denial_probability
    ) > area_under_curve(scored.is_denied, baseline.fillna(training.is_denied.mean()))


def test_mean_risk_stays_near_training_rate_under_covariate_shift(
    dataset_of, warehouse
):
    high_dti = {"debt_to_income_ratio": ">60%"}
    low_dti = {"debt_to_income_ratio": "<20%"}
    training_rows = [make_denied_application(**high_dti)] * 400 + [
        make_application(**high_dti)
    ] * 100
    training_rows += [make_denied_application(**low_dti)] * 100 + [
        make_application(**low_dti)
    ] * 4400
    holdout_rows = [
        make_application(activity_year="2023", **ratio) for ratio in (high_dti, low_dti)
    ] * 2500
    data = dataset_of(
        applications=training_rows + holdout_rows, market_lookup=[market()]
    )

    scored_df = denial_risk.denial_risk(warehouse, data.purchases)
    risk_by_dti = dict(
        to_sorted_tuples(scored_df.select("debt_to_income_ratio", "denial_probability"))
    )
    assert 0.129 < (risk_by_dti[">60%"] + risk_by_dti["<20%"]) / 2 <= 0.13
    assert risk_by_dti[">60%"] > 10 * risk_by_dti["<20%"]
    saved_model = denial_risk.load_denial_model(warehouse)
    rescored_df = denial_risk.score_applications(
        saved_model, data.purchases.where("activity_year = 2023")
    )
    assert_same_rows(rescored_df, scored_df)


def test_saved_denial_model_ignores_race_and_outcome(untidy, warehouse):
    scored_df = denial_risk.denial_risk(warehouse, untidy.purchases)
    relabelled_df = untidy.purchases.where("activity_year = 2023").withColumns(
        {
            "action_taken": F.lit(3),
            "race_group": F.lit("Minority"),
            "derived_race": F.lit("Asian"),
        }
    )
    rescored_df = denial_risk.score_applications(
        denial_risk.load_denial_model(warehouse), relabelled_df
    )

    assert (
        scored_df.where("denial_probability BETWEEN 0 AND 1").count()
        == relabelled_df.count()
    )
    assert_same_rows(
        rescored_df.drop("race_group", "is_denied"),
        scored_df.drop("race_group", "is_denied"),
    )


@pytest.mark.parametrize(
    "history, expected",
    [
        ([], None),
        ([make_application()] * 3, 0.0),
        ([make_denied_application()] * 3, 1.0),
    ],
)
def test_denial_risk_handles_empty_or_single_class_training_data(
    dataset_of, history, expected
):
    applications = [*history, make_denied_application(activity_year="2023")]
    data = dataset_of(applications=applications, market_lookup=[market()])
    (row,) = queries.denial_risk_model(data.spark, data.folder).collect()
    assert row.denial_probability == expected


def test_collateral_odds_converge_to_penalised_optimum(data):
    rows = run_named_sql("purchases", data).merge(
        run_named_sql("typed_tracts", data), on="census_tract"
    )
    rows = rows[(rows.income > 0) & rows.loan_to_value_ratio.between(0, 200)]
    fitted = run_named_query(queries.adjusted_collateral_odds, data).set_index("msa_md")

    assert set(fitted.index) == set(rows.msa_md)
    for market_code, group in rows.groupby("msa_md"):
        x = np.column_stack(
            [
                np.ones(len(group)),
                group.minority_pct,
                group.race_group == "Minority",
                group.loan_to_value_ratio / 100,
                np.log(group.income / 100),
            ]
        )
        y = group.is_collateral_denial.to_numpy(float)
        applications, denials, *coefficients = fitted.loc[market_code]
        gradient = x.T @ (y - (1 + np.tanh(x @ coefficients / 2)) / 2) - coefficients
        assert (applications, denials) == (len(y), y.sum())
        assert np.linalg.norm(gradient) < 0.01


def test_prior_strength_maximises_beta_binomial_likelihood(data):
    shrunken = run_named_query(queries.shrunken_denial_rates, data)
    assert len(shrunken) == run_named_sql("tract_outcomes", data).census_tract.count()
    log_gamma = np.vectorize(math.lgamma)

    def log_likelihood(n, d, strength):
        a = strength * d.sum() / n.sum()
        b = strength * (1 - d.sum() / n.sum())
        log_beta_posterior = (
            log_gamma(d + a) + log_gamma(n - d + b) - log_gamma(n + a + b)
        )
        return (
            log_beta_posterior - log_gamma(a) - log_gamma(b) + log_gamma(a + b)
        ).sum()

    for _, tracts in shrunken.groupby("msa_md"):
        n, d = tracts.applications.to_numpy(), tracts.denials.to_numpy()
        (strength,), rate = set(tracts.prior_strength), d.sum() / n.sum()
        max_log_likelihood = max(
            log_likelihood(n, d, k) for k in np.geomspace(1, 1000, 800)
        )
        assert 1 <= strength <= 1000
        assert log_likelihood(n, d, strength) > max_log_likelihood - 0.01
        assert np.allclose(tracts.market_rate, rate)
        assert np.allclose(tracts.shrunken_rate, (d + strength * rate) / (n + strength))


def test_single_outcome_market_gets_maximum_prior_strength(dataset_of):
    rows = [
        make_application(),
        make_application(census_tract="2"),
        make_denied_application(derived_msa_md="10002"),
    ]
    data = dataset_of(applications=rows, market_lookup=[market(), market("10002")])
    shrunken = run_named_query(queries.shrunken_denial_rates, data)
    assert list(shrunken.prior_strength) == [1000] * 3
    assert sorted(shrunken.shrunken_rate) == [0, 0, 1]


def test_lender_and_tract_effects_solve_normal_equations(data):
    rows = run_named_sql("purchases", data).dropna(subset=["lei", "census_tract"])
    dummies = {
        "lender": pd.get_dummies(rows.lei),
        "tract": pd.get_dummies(rows.census_tract),
    }
    design_matrix = pd.concat(dummies, axis=1)
    x = design_matrix.to_numpy(float)
    y = rows.is_denied.to_numpy(float)
    expected = np.linalg.solve(x.T @ x + 10 * np.eye(x.shape[1]), x.T @ (y - y.mean()))

    fitted = run_named_query(queries.lender_tract_effects, data).set_index(
        ["entity_type", "entity_id"]
    )
    assert len(fitted) == len(expected)
    fitted = fitted.loc[design_matrix.columns]
    assert np.abs(fitted.effect - expected).max() < 1e-4
    assert np.array_equal(fitted.applications, x.sum(axis=0))
    assert np.allclose(fitted.denial_rate, x.T @ y / x.sum(axis=0))


def test_segment_cost_is_close_to_best_of_ten_reference_kmeans_runs(data):
    segmented = run_named_query(queries.tract_segments, data)
    points = segmented[RANKS].to_numpy()
    centroids = segmented.groupby("segment")[RANKS].mean()
    distances = np.linalg.norm(points[:, None] - centroids.to_numpy(), axis=2)
    assigned_distances = distances[np.arange(len(points)), segmented.segment - 1]

    assert len(segmented) == len(run_named_sql("opportunity_score", data))
    assert list(centroids.index) == [1, 2, 3, 4, 5, 6]
    assert np.allclose(segmented.centre_distance, assigned_distances, atol=1e-9)
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.97
    assert (assigned_distances**2).sum() <= 1.25 * min(
        reference_kmeans_cost(points, seed) for seed in range(10)
    )


@pytest.mark.parametrize("distinct", [1, 3, 6, 7])
def test_tract_segments_handles_few_distinct_points(spark, distinct):
    rows = [(str(n), 1, (n % distinct / 7) ** 3, 0.0, 0.0, 0.5) for n in range(30)]
    scores_df = make_df(spark, RANKED_TRACTS_SCHEMA, rows)
    segmented = rank_structure.tract_segments(scores_df).toArrow().to_pandas()
    assert set(segmented.segment) == set(range(1, min(distinct, 6) + 1))
    assert segmented.groupby("denial_rate_rank").segment.nunique().max() == 1


def test_principal_components_diagonalise_covariance_matrix(data):
    covariance = run_named_sql("opportunity_score", data)[RANKS].cov().to_numpy()
    components = run_named_query(queries.score_principal_components, data)
    components = components.sort_values("component_number")
    loadings = components.filter(like="_loading").to_numpy()
    variances = components.component_variance

    assert np.allclose(loadings @ loadings.T, np.eye(4))
    assert np.allclose(loadings @ covariance @ loadings.T, np.diag(variances))
    assert variances.is_monotonic_decreasing
    assert np.allclose(components.variance_share, variances / np.trace(covariance))
    assert np.allclose(loadings.max(axis=1), np.abs(loadings).max(axis=1))


@pytest.mark.parametrize("tracts", [1, 5])
def test_zero_variance_ranks_have_no_principal_components(spark, tracts):
    scores_df = make_df(
        spark,
        RANKED_TRACTS_SCHEMA,
        [(str(n), 1, 0.0, 0.0, 0.0, 0.0) for n in range(tracts)],
    )
    assert rank_structure.score_principal_components(scores_df).collect() == []
