"""Hand-computed results for eight tracts, to catch errors shared by the Spark code and the SQL."""

import pytest

from tests.building import (
    make_application,
    make_denied_application,
    make_df,
    market,
    tract,
    write_tables,
)
from tests.comparing import to_sorted_tuples
from tractwise.plans.dataset import Dataset
from tractwise.plans.marts.metros import missing_markets
from tractwise.plans.marts.scoring import (
    RANK_COLUMNS,
    ScoreWeights,
    opportunity_score,
    with_score,
)
from tractwise.plans.opportunity.variants import within_metro_score

A, B, C, D, E, THIN, DESERTED = (f"030010001{n:02d}" for n in range(7))


def make_tract_applications(census_tract, msa_md, num_applications, denial_reasons=()):
    location = {"census_tract": census_tract, "derived_msa_md": msa_md}
    denied = [make_denied_application(reason, **location) for reason in denial_reasons]
    return denied + [make_application(**location)] * (num_applications - len(denied))


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory):
    applications = [
        *make_tract_applications(A, "1", 10),
        *make_tract_applications(B, "2", 20, "11133"),
        *make_tract_applications(C, "3", 20, "4444411259"),
        *make_tract_applications(D, "1", 40, [*"444444443", None]),
        *make_tract_applications(E, "4", 12, "444777777"),
        *make_tract_applications(THIN, "5", 9),
        *make_tract_applications(DESERTED, "6", 10),
        *make_tract_applications(None, "7", 10),
    ]
    white_population = {A: 900, B: 500, C: 200, D: 300, THIN: 400}
    survey = [
        tract(tract_id, b02001_002e=count)
        for tract_id, count in white_population.items()
    ]
    survey += [tract(E, b02001_001e=0), tract(DESERTED, b01003_001e=0)]
    metros = ["Ashby", "Ashby", "Brook", "Corve", "Dunlow", "Eastry", "Corve"]
    lookup = [market(str(code), name) for code, name in enumerate(metros, 1)]
    data_dir = tmp_path_factory.mktemp("example")
    write_tables(
        data_dir, applications=applications, tract_survey=survey, market_lookup=lookup
    )
    return Dataset(spark, data_dir)


def test_tract_below_minimum_is_dropped_and_null_tract_counts_toward_market_coverage(
    example,
):
    mart_tracts = {row.census_tract for row in example.denials.collect()}
    assert mart_tracts == {A, B, C, D, E, DESERTED, None}
    assert to_sorted_tuples(missing_markets(example.lookup, example.denials)) == [
        (5, "Dunlow")
    ]


def test_ranks_and_scores(example):
    assert to_sorted_tuples(
        example.scores.select("census_tract", *RANK_COLUMNS, "opportunity_score")
    ) == [
        (A, 0.00, 0.00, 0.00, 0.25, 0.050),
        (B, 0.25, 0.25, 0.50, 0.50, 0.350),
        (C, 0.75, 0.75, 0.50, 1.00, 0.750),
        (D, 0.25, 1.00, 1.00, 0.75, 0.725),
        (E, 1.00, 0.50, 0.25, 0.00, 0.500),
    ]


def test_scores_with_custom_weights(example):
    scores_df = opportunity_score(
        example.denials, example.demographics, ScoreWeights(1 / 3, 2 / 3, 0, 0)
    )
    scores_by_tract = dict(
        to_sorted_tuples(scores_df.select("census_tract", "opportunity_score"))
    )
    assert scores_by_tract == {A: 0.0, B: 0.25, C: 0.75, D: 0.75, E: 0.667}


@pytest.mark.parametrize("weights", [(0.5, 0.5, 0.5, 0.5), (1.2, -0.2, 0, 0)])
def test_weights_must_be_non_negative_and_sum_to_one(weights):
    with pytest.raises(ValueError):
        ScoreWeights(*weights)


def test_score_rounds_half_up_to_three_decimals(spark):
    schema = (
        "denial_rate double, collateral_denial_pct double, total_applications int, "
        "minority_pct double"
    )
    metrics_df = make_df(
        spark, schema, [(rank / 200, None, 10, None) for rank in range(201)]
    )
    scores = sorted(row.opportunity_score for row in with_score(metrics_df).collect())
    assert scores == [(3 * rank + 1) // 2 / 1000 for rank in range(201)]


def test_metro_score_is_zero_for_single_tract_metro(example):
    scored_df = within_metro_score(example.scores, example.metros)
    metro_scores_df = scored_df.select("census_tract", "metro_score")
    assert dict(to_sorted_tuples(metro_scores_df)) == {
        A: 0.0,
        B: 0.5,
        C: 0.0,
        D: 0.85,
        E: 0.0,
    }
