"""Tests for ingestion: loaded records, quarantined records and rerun behaviour.

The error pages and malformed files below are synthetic test data.
"""

import json

import pytest

from tests import building
from tests.building import make_df, make_landing, make_response
from tests.comparing import assert_same_rows, to_sorted_tuples
from tractwise.errors import DataQualityError
from tractwise.plans.ingest import (
    applications,
    demographics,
    gazetteer,
    markets,
    raw_table,
)
from tractwise.plans.steps.loading.queries import csv_inferred_load
from tractwise.schemas import MARKET_COLUMNS, RAW_APPLICATIONS, RAW_DEMOGRAPHICS
from tractwise.sources import csv_files, extracts, responses

ERROR_PAGE = "<html>\nactivity_year is not valid\n</html>"


@pytest.fixture
def load(spark, warehouse):
    def run_load(*landings, **options):
        lines = applications.select_lines_to_load(
            make_df(spark, "application_extracts", landings)
        )
        return applications.load_applications(warehouse, lines, **options)

    return run_load


def test_load_aligns_columns_by_name_and_keeps_extra_columns(load):
    raw_df = load(
        make_landing(
            1, 'activity_year,lei,income\r\n2022," A, ""B"" ",Exempt\r\n\r\n', "a.csv"
        ),
        make_landing(
            2,
            ' income ,lien-status,"activity_year",lei,lei\n"NA",1,"",first,second\n',
            "b.csv",
        ),
    )
    actual_df = raw_df.select(
        "activity_year", "lei", "income", "loan_amount", "lien_status"
    )
    assert [tuple(row) for row in actual_df.orderBy("file_name").collect()] == [
        ("2022", ' A, "B" ', "Exempt", None, None),
        (None, "first", None, None, "1"),
    ]


def test_loads_latest_valid_landing_and_quarantines_invalid_input(load, warehouse):
    raw_df = load(
        make_landing(1, "activity_year,lei\n2022,superseded\n", minute=5),
        make_landing(
            2, "activity_year,lei\n2022,kept\n2022,kept\n2022,a,b\n2022", minute=5
        ),
        make_landing(3, "activity_year,lei\n2022,listed late\n", minute=0),
        make_landing(4, ERROR_PAGE, minute=9),
        make_landing(5, None, "lost.csv"),
        make_landing(6, "activity_year,lei\n", "bare.csv"),
    )
    quarantine_df = warehouse.read(applications.QUARANTINE_TABLE)
    assert to_sorted_tuples(raw_df.select("lei")) == [("kept",), ("kept",)]
    assert to_sorted_tuples(
        quarantine_df.select("extract_id", "line_number", "reason", "line")
    ) == [
        (2, 4, "ragged_line", "2022,a,b"),
        (2, 5, "ragged_line", "2022"),
        (4, 1, "bad_header", "<html>"),
        (5, 1, "no_body", ""),
    ]
    counts_df = warehouse.read(applications.FILE_COUNTS_TABLE).select(
        "file_name", "record_count"
    )
    assert to_sorted_tuples(counts_df) == [("a.csv", 2), ("bare.csv", 0)]


def test_year_reload_is_idempotent_and_preserves_other_years(load):
    def make_year_landing(year, *lenders):
        body = "activity_year,lei\n" + "".join(f"{year},{lei}\n" for lei in lenders)
        return make_landing(year, body, f"{year}.csv", request_year=year)

    def collect_lenders(raw_df):
        return to_sorted_tuples(raw_df.select("request_year", "lei"))

    load(make_year_landing(2022, "a"), make_year_landing(2023, "b"))
    for _ in range(2):
        reloaded_df = load(
            make_year_landing(2022, "c"), make_year_landing(2023, "d"), years=[2022]
        )
        assert collect_lenders(reloaded_df) == [(2022, "c"), (2023, "b")]
    assert collect_lenders(load(make_landing(1, ERROR_PAGE))) == [
        (2022, "c"),
        (2023, "b"),
    ]
    assert collect_lenders(load(make_year_landing(2022))) == [(2023, "b")]


@pytest.mark.parametrize("body", [ERROR_PAGE, "", "activity_year,lei\n2022\n"])
def test_strict_load_fails_before_modifying_table(load, warehouse, body):
    load(make_landing(1, "activity_year\nold\n"), strict=True)
    with pytest.raises(DataQualityError, match="bad.csv"):
        load(
            make_landing(1, "activity_year\nnew\n"),
            make_landing(2, body, "bad.csv"),
            strict=True,
        )
    assert to_sorted_tuples(
        warehouse.read(RAW_APPLICATIONS).select("activity_year")
    ) == [("old",)]


def test_year_without_files_is_reported_and_keeps_existing_rows(load, caplog):
    load(make_landing(1, "activity_year\nold\n"))
    assert to_sorted_tuples(load(years=[2022]).select("activity_year")) == [("old",)]
    assert "2022: no file arrived" in caplog.text
    with pytest.raises(DataQualityError, match="2022"):
        load(years=[2022], strict=True)


def test_plain_files_with_many_input_splits_match_landing_records(
    spark, warehouse, untidy, configure, tmp_path
):
    landings_df = extracts.get_latest_valid(untidy.table("application_extracts"))
    for row in landings_df.collect():
        (tmp_path / f"a+b_{row.request_year}_10001 {row.file_name}").write_bytes(
            row.body.encode()
        )
    (tmp_path / "empty_2022_10002.csv").write_text("")
    (tmp_path / "error page_2022_10003.csv").write_text(ERROR_PAGE)

    configure("spark.sql.files.maxPartitionBytes", "4096")
    raw_df = applications.load_applications(
        warehouse, extracts.read_file_lines(spark, str(tmp_path))
    )
    expected_df = extracts.parse_full_records(
        extracts.explode_landing_lines(landings_df)
    )
    expected_df = expected_df.drop("request_market", "file_name")
    assert_same_rows(raw_df.select(*expected_df.columns), expected_df)
    bad_files_df = warehouse.read(applications.QUARANTINE_TABLE).filter(
        "line_number = 1"
    )
    assert to_sorted_tuples(bad_files_df.select("file_name", "reason")) == [
        ("empty_2022_10002.csv", "no_body"),
        ("error page_2022_10003.csv", "bad_header"),
    ]


def test_plain_file_preserves_repeated_headers_and_bare_carriage_returns(
    spark, tmp_path
):
    body = "activity_year,lei\r\n2022,a\rb\nactivity_year,lei\n\nactivity_year,lei\r\n"
    (tmp_path / "a_2022_10001.csv").write_bytes(body.encode())
    landing_lines = extracts.explode_landing_lines(
        make_df(spark, "application_extracts", [make_landing(1, body)])
    )
    for lines in (extracts.read_file_lines(spark, str(tmp_path)), landing_lines):
        assert to_sorted_tuples(extracts.parse_full_records(lines).select("lei")) == [
            ("a\rb",),
            ("lei",),
            ("lei",),
        ]


def test_file_redelivered_under_another_year_is_excluded_from_original_year(load):
    raw_df = load(
        make_landing(1, "activity_year\nmoved\n"),
        make_landing(2, "activity_year\nmoved\n", minute=1, request_year=2023),
        make_landing(3, "activity_year\nstays\n", "b.csv"),
        years=[2022],
    )
    assert to_sorted_tuples(raw_df.select("activity_year")) == [("stays",)]


def test_landing_deduplication_matches_with_and_without_broadcast(untidy):
    landings_df = untidy.table("application_extracts")
    assert_same_rows(
        *(
            extracts.get_latest_valid_and_invalid(landings_df, limit)
            for limit in (0, 1000)
        )
    )


def test_irregular_column_names_do_not_collide_and_notice_file_adds_no_columns(load):
    raw_df = load(
        make_landing(1, "activity_year,LEI,file_name,a.b `c`,,lei\n2022,1,2,3,4,5\n"),
        make_landing(2, "no such activity_year\n", "notice.csv"),
    )
    extra_columns = raw_table.further_names(raw_df)
    assert sorted(raw_df.select(*extra_columns).first()) == ["1", "2", "3", "4"]
    assert to_sorted_tuples(raw_df.select("file_name", "lei")) == [("a.csv", "5")]


def test_survey_records_are_parsed_using_their_response_header(spark, warehouse):
    payload = [
        ["tract", "county", "state", "B01003_001E", "NAME", "NAME", "B19013_001E"],
        [
            "000100",
            "001",
            "03",
            "-666666666",
            "first",
            ' last, "quoted"\r\n',
            "n/a",
            "surplus",
        ],
        ["000200", "001", "03"],
        ["000300", "", "03"],
    ]
    response_rows = [
        make_response(1, json.dumps(payload)),
        make_response(2, json.dumps(payload[:1]), minute=1, http_status=500),
    ]
    states_df = make_df(spark, "target_states", building.STATES[:1])
    inputs = make_df(spark, "survey_responses", response_rows), states_df

    with pytest.raises(DataQualityError):
        demographics.load_demographics(warehouse, *inputs, strict=True)
    assert not warehouse.exists(RAW_DEMOGRAPHICS)
    for _ in range(2):
        loaded_df = demographics.load_demographics(warehouse, *inputs)
        actual_df = loaded_df.select(
            "census_tract", "state_abbr", "name", "b01003_001e", "b19013_001e"
        )
        assert to_sorted_tuples(actual_df) == [
            ("03001000100", "QV", ' last, "quoted"\r\n', -666666666, None),
            ("03001000200", "QV", None, None, None),
        ]
    quarantine_df = warehouse.read(demographics.QUARANTINE)
    reasons_df = quarantine_df.select("response_id", "record_number", "reason")
    assert to_sorted_tuples(reasons_df) == [
        (1, 3, "no_tract_id"),
        (2, None, "http_error"),
    ]
    assert warehouse.notes(RAW_DEMOGRAPHICS)["tracts"] == 2


def test_response_files_derive_state_from_file_name(spark, tmp_path):
    for name in ("survey_2022_14.json", "survey_2022_58.json"):
        (tmp_path / name).write_text(building.make_json_body([building.tract()]))
    responses_df = responses.read_response_files(spark, str(tmp_path))
    tracts_df = demographics.parse_tract_records(
        responses_df, make_df(spark, "target_states", building.STATES)
    )
    assert to_sorted_tuples(tracts_df.select("census_tract", "state_abbr")) == [
        (building.TRACT, "ZR")
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_market_list_keeps_leading_zeros_and_duplicates_and_rejects_invalid_codes(
    spark, warehouse, tmp_path, line_end
):
    valid_line = ' 10001,"Côte d\'Or, QV",a/b,03,QV'
    lines = [
        "msa_md,msa_name,short_name,state_fips,state_abbr",
        valid_line,
        valid_line,
        "1.0,x,y,14,ZR",
    ]
    (tmp_path / "markets.csv").write_bytes(line_end.join(lines).encode())
    for _ in range(2):
        lookup_df = markets.load_markets(
            warehouse, markets.read_market_list(spark, str(tmp_path))
        )
        assert (
            to_sorted_tuples(lookup_df)
            == [(10001, "Côte d'Or, QV", "a/b", "03", "QV")] * 2
        )
    assert to_sorted_tuples(
        warehouse.read(markets.REJECTED_MARKETS_TABLE).select("msa_md")
    ) == [("1.0",)]


def test_market_list_distinguishes_quoted_empty_string_from_null(spark, tmp_path):
    (tmp_path / "markets.csv").write_text(
        ",".join(MARKET_COLUMNS) + '\n10001,,"",03,QV\n'
    )
    markets_df = markets.read_market_list(spark, str(tmp_path))
    assert to_sorted_tuples(markets_df) == [("10001", None, "", "03", "QV")]


def test_gazetteer_ignores_padding_and_rejects_missing_column(spark, tmp_path):
    padded_path = tmp_path / "padded.txt"
    incomplete_path = tmp_path / "partial.txt"
    padded_path.write_text(
        "USPS\tGEOID\tINTPTLAT\tINTPTLONG    \nQV\t03001\t+1.5\t-2.5   \nQV\t03002\t \t1e1\n"
    )
    incomplete_path.write_text("GEOID\tINTPTLAT\n03001\t1.5\n")

    centroids_df = gazetteer.centroids(
        gazetteer.read_gazetteer(spark, str(padded_path))
    )
    assert to_sorted_tuples(centroids_df) == [
        ("03001", 1.5, -2.5),
        ("03002", None, 10.0),
    ]
    with pytest.raises(DataQualityError, match="INTPTLONG"):
        gazetteer.read_gazetteer(spark, str(incomplete_path))


def test_quoted_line_break_does_not_split_gazetteer_row(spark, tmp_path):
    (tmp_path / "centres.txt").write_text(
        'GEOID\tINTPTLAT\tINTPTLONG\n03001\t"1\n"\t2\n'
    )
    centroids_df = gazetteer.centroids(gazetteer.read_gazetteer(spark, str(tmp_path)))
    assert to_sorted_tuples(centroids_df) == [("03001", None, 2.0)]


def test_schema_inference_reads_ids_as_numbers_and_keeps_all_columns(dataset_of):
    data = dataset_of(tract_survey=[building.tract(name="A, B", b03003_003e=None)])
    estimates = (1000, 60000, 250000, 1000, 600, 200, 1000, None)
    loaded_df = csv_inferred_load(data.spark, data.folder)
    assert to_sorted_tuples(loaded_df) == [
        (3001000100, "QV", "A, B", 3, 1, 100, *estimates)
    ]


def test_clean_column_names_rejects_name_collisions(spark):
    with pytest.raises(DataQualityError, match="msa_md"):
        csv_files.clean_column_names(
            spark.range(1).select("id", "id").toDF("msa-md", "msa_md ")
        )
