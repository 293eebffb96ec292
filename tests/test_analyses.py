"""Test analyses against small hand-computed cases, which also cross-check the SQL."""

import pytest

from tests.building import make_application, make_denied_application, market, tract
from tests.comparing import to_sorted_tuples
from tractwise.plans.fairness import applicants, neighbourhoods
from tractwise.plans.lenders import competition
from tractwise.plans.quality import consistency
from tractwise.plans.spatial import neighbours, territories

TRACTS = [f"030010001{number:02d}" for number in range(6)]
MINORITY = {"derived_race": "Asian"}


def outcomes(denied: int, originated: int, **overrides) -> list[dict]:
    return [make_denied_application(**overrides)] * denied + [
        make_application(**overrides)
    ] * originated


@pytest.fixture
def street(dataset_of):
    """Return a factory for a line of tracts 1.7 km apart, given denials per ten applications."""

    def build(*denial_counts: int):
        rows_by_tract = [
            outcomes(n, 10 - n, census_tract=tract_id)
            for tract_id, n in zip(TRACTS, denial_counts)
        ]
        centroids = [
            {"geoid": tract_id, "intptlat": str(i * 0.015), "intptlong": "0"}
            for i, tract_id in enumerate(TRACTS)
        ]
        rows = [row for tract_rows in rows_by_tract for row in tract_rows]
        return dataset_of(
            applications=rows, tract_gazetteer=centroids, market_lookup=[market()]
        )

    return build


def test_income_driven_denial_gap_disappears_after_controlling_for_income(dataset_of):
    low_income = outcomes(20, 20, income="40", **MINORITY) + outcomes(5, 5, income="40")
    high_income = outcomes(1, 9, income="140", **MINORITY) + outcomes(
        4, 36, income="140"
    )
    data = dataset_of(applications=low_income + high_income, market_lookup=[market()])

    (gap,) = applicants.denial_gap_decomposition(data.purchases, data.metros).collect()
    assert (gap.explained_gap, gap.unexplained_gap) == pytest.approx(
        (21 / 50 - 9 / 50, 0)
    )
    (odds,) = applicants.stratified_denial_odds(data.purchases).collect()
    assert odds.crude_odds_ratio == pytest.approx((21 / 29) / (9 / 41))
    assert odds.adjusted_odds_ratio == pytest.approx(1)
    (matched,) = applicants.matched_applicant_gap(data.purchases).collect()
    assert matched.control_denial_rate == pytest.approx(matched.minority_denial_rate)


def test_dissimilarity_is_one_when_fully_segregated_and_zero_when_evenly_distributed(
    dataset_of,
):
    white_tract, black_tract = TRACTS[:2]
    data = dataset_of(
        applications=outcomes(1, 9, census_tract=white_tract)
        + outcomes(3, 7, census_tract=black_tract),
        tract_survey=[
            tract(white_tract, b02001_002e=1000, b02001_003e=0),
            tract(black_tract, b02001_002e=0, b02001_003e=1000),
        ],
        market_lookup=[market()],
    )
    segregation_df = neighbourhoods.metro_segregation(
        data.purchases, data.demographics, data.metros
    )
    actual_df = segregation_df.select(
        "resident_group", "dissimilarity", "isolation", "home_tract_denial_rate"
    )
    assert to_sorted_tuples(actual_df) == [
        ("black_alone", 1, 1, 0.3),
        ("hispanic_latino", 0, 0.1, 0.2),
        ("white_alone", 1, 1, 0.1),
    ]


def test_turnover_counts_denial_only_lender_as_exit_but_not_tract_change(dataset_of):
    rows = [
        *[
            make_application(lei="stays", activity_year=year)
            for year in ("2030", "2031")
        ],
        make_application(lei="moves", activity_year="2030"),
        make_application(lei="moves", activity_year="2031", census_tract=TRACTS[2]),
        make_application(lei="enters", activity_year="2031"),
        *[
            make_application(lei="leaves", activity_year="2030", census_tract=tract_id)
            for tract_id in TRACTS
        ],
        make_denied_application(
            lei="leaves", census_tract=TRACTS[1], activity_year="2031"
        ),
        make_application(lei="long gone", activity_year="2029"),
    ]
    data = dataset_of(
        applications=rows, tract_survey=map(tract, TRACTS), market_lookup=[market()]
    )
    turnover_df = competition.lender_turnover(data.purchases, data.demographics)
    assert to_sorted_tuples(turnover_df) == [(10001, "White-Majority", 2, 1, 1, 1 / 3)]


def test_detects_each_filing_contradiction_and_ignores_exempt_reason(dataset_of):
    rows = [
        make_denied_application(
            "1111",
            county_code="03001",
            property_value="250000",
            loan_to_value_ratio="80",
        ),
        make_denied_application("10"),
        make_denied_application(interest_rate="5.5"),
        make_application(denial_reason_1="3"),
        make_application(county_code="03003"),
        make_application(property_value="200000", loan_to_value_ratio="50"),
    ]
    violations_df = consistency.filing_contradictions(
        dataset_of(applications=rows).table("applications")
    )
    assert (
        to_sorted_tuples(violations_df.select("applications", "violations"))
        == [(6, 1)] * 5
    )


@pytest.mark.parametrize(
    "denials, expected", [((0, 5, 0, 5), -1), ((0, 0, 5, 5), 1 / 3)]
)
def test_morans_i_for_alternating_and_clustered_rates(street, denials, expected):
    data = street(*denials)
    (row,) = neighbours.denial_spatial_autocorrelation(
        data.denials, data.centroids
    ).collect()
    assert (row.neighbour_pairs, row.morans_i) == (3, pytest.approx(expected))


def test_branch_selection_stops_when_all_demand_is_covered(street):
    data = street(1, 5, 5, 5, 0, 2)
    sites_df = territories.branch_site_selection(
        data.denials, data.metros, data.centroids
    )
    assert to_sorted_tuples(sites_df.drop("short_name")) == [
        (1, TRACTS[2], 15, 15),
        (2, TRACTS[4], 2, 17),
        (3, TRACTS[0], 1, 18),
    ]
