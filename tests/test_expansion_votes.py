"""Test the aggregation of similar lenders' votes. All lenders and tracts are synthetic."""

import random

from tests.building import make_df
from tests.comparing import assert_same_rows, to_sorted_tuples
from tractwise.plans.lenders import expansion

HOLDINGS_SCHEMA = (
    "lei string, lends boolean, census_tract string, msa_md bigint, opportunity_score double,"
    " lenders bigint, district bigint"
)


def test_keeps_only_top_k_new_tracts_per_district_including_ties(spark):
    portfolios = {
        "a": range(200),
        "b": range(1, 200),
        "asker": [1],
        "everywhere": range(200),
    }
    holdings = [
        (lei, lei != "asker", f"t{n:03d}", 1, 0.99 - n // 2 / 1000, 3, n // 100)
        for lei, tracts in portfolios.items()
        for n in tracts
    ]
    vote_weights = [
        ("asker", "a", 0.25),
        ("asker", "b", 0.75),
        ("everywhere", "a", 1.0),
    ]
    votes_df = expansion.aggregate_top_votes(
        make_df(spark, "lei string, competitor_lei string, vote double", vote_weights),
        make_df(spark, HOLDINGS_SCHEMA, holdings),
        make_df(
            spark,
            "lei string, msa_md bigint, market_share double",
            [("asker", 1, 0.01)],
        ),
        k=1,
    )
    assert to_sorted_tuples(votes_df.select("lei", "census_tract", "vote")) == [
        ("asker", tract_id, 1.0) for tract_id in ("t002", "t003", "t100", "t101")
    ]


def test_recommendations_are_independent_of_district_size(spark):
    rng = random.Random(0)
    tracts = [(f"t{n:02d}", 1 + n % 2, 0.99 - n // 4 * 0.01) for n in range(60)]
    rows = [
        (f"lender {n}", tract_id, market, rng.choice([1, 1, 3]))
        for n in range(25)
        for tract_id, market, _ in rng.sample(tracts, rng.choice([2, 8, 40]))
    ]
    # The third market has no originations, so its district has no votes to aggregate.
    tracts, rows = [*tracts, ("far", 3, 0.9)], [*rows, ("refuser", "far", 3, 3)]
    inputs = (
        make_df(
            spark,
            "census_tract string, msa_md bigint, opportunity_score double",
            tracts,
        ),
        make_df(
            spark,
            "lei string, census_tract string, msa_md bigint, action_taken bigint",
            rows,
        ),
    )
    assert_same_rows(
        expansion.expansion_recommendations(*inputs, k=3, district_pairs=20),
        expansion.expansion_recommendations(*inputs, k=3),
    )
