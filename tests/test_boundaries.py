"""Test the boundary conditions of each rule against hand-computed results.

All downloads, including error pages, are synthetic test data.
"""

import pytest

from tests.building import (
    STATES,
    make_application,
    make_denied_application,
    make_df,
    make_json_body,
    make_landing,
    market,
    make_response,
    tract,
)
from tests.comparing import to_sorted_tuples
from tractwise.catalog import all_queries
from tractwise.plans.marts.metros import join_metros

QUERIES = all_queries()
TRACTS = [f"030010001{number:02d}" for number in range(8)]
HEADER = "activity_year,lei\n"


@pytest.fixture
def run(dataset_of):
    """Return a runner for named queries on given rows, defaulting to one target market and state."""

    def run_query(name: str, columns: str, **tables) -> list[tuple]:
        data = dataset_of(
            **{"market_lookup": [market()], "target_states": STATES[:1], **tables}
        )
        return to_sorted_tuples(
            QUERIES[name](data.spark, data.folder).selectExpr(*columns.split("; "))
        )

    return run_query


def test_survey_history_versions_reverted_values_but_not_consecutive_duplicates(run):
    fetches = [(0, 100), (1, 100), (2, 999), (2, 200), (3, 100)]
    responses = [
        make_response(
            response_id, make_json_body([tract(b01003_001e=population)]), minute=minute
        )
        for response_id, (minute, population) in enumerate(fetches)
    ]
    columns = (
        "version_number; b01003_001e; minute(valid_from); minute(valid_to); is_current"
    )
    assert run("survey_history", columns, survey_responses=responses) == [
        (1, 100, 0, 2, False),
        (2, 200, 2, 3, False),
        (3, 100, 3, None, True),
    ]


def test_restatements_count_duplicates_and_skip_invalid_landings(run):
    landings = [
        make_landing(1, HEADER + "2022,a\n" * 3 + "2022,b\n2022,NA\n"),
        make_landing(2, "<html>", minute=1),
        make_landing(
            3, 'lei,activity_year\r\n"a",2022\r\n,2022\r\nc,2022\r\n', minute=2
        ),
    ]
    assert run("extract_restatements", "*", application_extracts=landings) == [
        (3, "a.csv", 1, 2, 1, 3)
    ]


def test_schema_drift_reports_reordered_missing_and_empty_columns(run):
    landings = [
        make_landing(1, HEADER + "2022,a\n"),
        make_landing(2, "lei,activity_year,lei\nNA,2022,second\n", "b.csv"),
        make_landing(3, "activity_year\n2023\n", "c.csv", request_year=2023),
        make_landing(4, "activity_year,never_filled\n", "d.csv"),
    ]
    assert run("extract_schema_drift", "*", application_extracts=landings) == [
        (2022, "activity_year", 2, 0, 1, 2, 2),
        (2022, "lei", 2, 0, 1, 2, 1),
        (2023, "activity_year", 1, 0, 1, 1, 1),
        (2023, "lei", 0, 1, None, None, 0),
    ]


def test_delivery_is_complete_only_if_no_file_is_truncated(run):
    landings = [
        make_landing(1, HEADER + "2022,cut"),
        make_landing(2, HEADER + "2022,whole\n", minute=1),
        make_landing(3, HEADER + "2023,cut", "b.csv", request_year=2023),
        make_landing(4, None, "c.csv", request_market="010002"),
    ]
    markets = [market(), market("10002")]
    assert run(
        "delivery_gaps", "*", application_extracts=landings, market_lookup=markets
    ) == [
        (2022, 10001, 1, 1, 0, "complete"),
        (2022, 10002, 1, 0, 0, "absent"),
        (2023, 10001, 1, 1, 1, "incomplete"),
        (2023, 10002, 0, 0, 0, "absent"),
    ]


def test_peer_range_includes_lenders_of_exactly_half_and_double_size(run):
    rows = [
        make_application(lei=f"size {size}", census_tract=TRACTS[size == 2])
        for size in (1, 2, 4, 8, 9, 19)
        for _ in range(size)
    ]
    tracts = [tract(TRACTS[0], b02001_002e=500), tract(TRACTS[1], b02001_002e=499)]
    columns = "applications; peer_count; peer_applications; peer_minority_tract_share"
    assert run(
        "lender_peer_comparison", columns, applications=rows, tract_survey=tracts
    ) == [
        (1, 1, 2, 1.0),
        (2, 2, 5, 0.0),
        (4, 2, 10, 0.2),
        (8, 2, 13, 0.0),
        (9, 1, 8, 0.0),
        (19, 0, 0, None),
    ]


def test_tracts_with_equal_weighted_scores_tie_for_first_rank(run):
    # The first tract leads on denials and volume, the second on collateral and minority share.
    # Each pair of metrics carries half of the total weight.
    rows = [make_denied_application("1")] * 11 + [
        make_denied_application(),
        make_application(),
    ]
    rows += [make_denied_application(census_tract=TRACTS[1])] + [
        make_application(census_tract=TRACTS[1])
    ] * 10
    rows += [make_application(census_tract=TRACTS[2])] * 10
    tracts = [
        tract(tract_id, b02001_002e=white_count)
        for tract_id, white_count in zip(TRACTS, (600, 100, 900))
    ]
    columns = "census_tract; base_place; best_place; worst_place; times_in_top"
    assert run(
        "score_weight_sensitivity", columns, applications=rows, tract_survey=tracts
    ) == [
        (TRACTS[0], 1, 1, 2, 84),
        (TRACTS[1], 1, 1, 2, 84),
        (TRACTS[2], 3, 3, 3, 84),
    ]


def test_income_band_lower_bound_is_inclusive(run):
    incomes = (49_999, 50_000, 80_000, 100_000, 120_000)
    populations = (1, 1, 1, 1, 4)
    tracts = [
        tract(t, b19013_001e=i, b01003_001e=p)
        for t, i, p in zip(TRACTS, incomes, populations)
    ]
    rows = [make_application(census_tract=tract_id) for tract_id in TRACTS[:5]] * 10
    columns = "income_band; metro_income; tract_count"
    assert run(
        "tract_income_bands", columns, applications=rows, tract_survey=tracts
    ) == [
        ("low", 100_000, 1),
        ("middle", 100_000, 2),
        ("moderate", 100_000, 1),
        ("upper", 100_000, 1),
    ]


def test_value_ratio_is_half_for_tract_priced_at_quarter_of_other_tract(run):
    rows = [
        make_application(
            census_tract=tract_id,
            income=str(income),
            property_value=str(income * factor),
        )
        for tract_id, factor, count in zip(TRACTS, (1000, 4000, 2000), (10, 10, 9))
        for income in range(50, 50 + 10 * count, 10)
    ]
    columns = "census_tract; round(value_ratio, 9)"
    assert run("tract_undervaluation", columns, applications=rows) == list(
        zip(TRACTS, (0.5, 2))
    )


@pytest.mark.parametrize("known, filled", [(5, (2100, "model")), (4, (None, "none"))])
def test_imputation_model_requires_at_least_five_known_home_values(run, known, filled):
    tract_features = list(
        zip(TRACTS, (100, 200, 300, 400, 500, 700), (1, 4, 2, 8, 5, 3))
    )
    tracts = [
        tract(
            tract_id,
            b19013_001e=income,
            b25077_001e=income * area if i < known else -666666666,
        )
        for i, (tract_id, income, area) in enumerate(tract_features)
    ]
    areas = [{"geoid": tract_id, "aland": area} for tract_id, _, area in tract_features]
    columns = "census_tract; round(home_value, 4); value_source"
    result = run(
        "home_value_imputation", columns, tract_survey=tracts, tract_gazetteer=areas
    )
    assert (result[0][1:], result[-1][1:]) == ((100, "survey"), filled)


def test_denial_matches_loan_at_exact_tolerances_unless_same_lender(run):
    def make_buyer(factory, lei: str, income: float, property_value: int) -> dict:
        demographics = {"derived_sex": "Joint", "applicant_age": "35-44"}
        return factory(
            lei=lei,
            income=str(income),
            property_value=str(property_value),
            **demographics,
        )

    rows = [
        make_buyer(make_application, "other", 105, 310_000),
        make_denied_application(),
    ]
    rows += [make_buyer(make_denied_application, "own", 100, 300_000)] * 2 + [
        make_buyer(make_denied_application, "other", 105, 310_000)
    ]
    rows += [
        make_buyer(make_denied_application, "own", 99.9, 310_000),
        make_buyer(make_denied_application, "own", 105, 320_001),
    ]
    columns = "denials; linkable_denials; served_denials; open_amount"
    assert run("denials_served_elsewhere", columns, applications=rows) == [
        (6, 5, 2, 800_000)
    ]


def test_crosswalk_reallocates_counts_in_one_hop_and_preserves_total(run):
    crosswalk = [
        (1, "a", "b", 0.1),
        (2, "a", "c", 0.3),
        (3, "a", None, 0.6),
        (4, "b", "c", 1.0),
    ]
    rows = [make_denied_application(census_tract="a")] * 4 + [
        make_application(census_tract="unplaced")
    ]
    rows += [make_application(census_tract="b", activity_year="2023")]
    columns = (
        "census_tract; activity_year; round(applications, 9); previous_denial_rate"
    )
    assert run(
        "tract_boundary_crosswalk",
        columns,
        applications=rows,
        tract_crosswalk=crosswalk,
    ) == [
        (None, 2022, 1, None),
        ("b", 2022, 1, None),
        ("b", 2023, 1, 1),
        ("c", 2022, 3, None),
    ]


def test_left_join_keeps_unmatched_market_with_null_label(spark):
    scores_df = make_df(spark, "msa_md bigint", [(1,), (2,)])
    metros_df = make_df(spark, "msa_md bigint, short_name string", [(1, "Ashby")])
    assert to_sorted_tuples(join_metros(scores_df, metros_df, "left")) == [
        (1, "Ashby"),
        (2, None),
    ]
