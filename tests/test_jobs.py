"""Tests for jobs that write tables: idempotent reruns and recovery from a crash at any point."""

import pytest
from pyspark.sql import functions as F

from tests.building import (
    MARKET,
    make_application,
    make_csv_body,
    make_denied_application,
    make_df,
    make_landing,
    market,
    tract,
)
from tests.comparing import assert_same_rows, run_sql, to_sorted_tuples
from tests.stopping import SimulatedCrash, run_with_restarts, crash_before_publishing
from tractwise import schemas
from tractwise.catalog import get_standalone_sql
from tractwise.errors import DataQualityError
from tractwise.plans.ingest.applications import select_lines_to_load, load_applications
from tractwise.plans.ingest.demographics import parse_tract_records
from tractwise.plans.maintenance import editions, exports, incremental, reloads
from tractwise.plans.marts import staging, transform
from tractwise.plans.marts.refresh import run_refresh
from tractwise.plans.quality import deliveries, double_loads, outliers, raw_tables
from tractwise.sources import extracts

DELIVERY_SCHEMA = (
    f"{schemas.INPUT_SCHEMAS['applications']}, request_year int, request_market string"
)


def test_refresh_recovers_from_crash_at_every_write(untidy, warehouse):
    tables = map(untidy.table, ("survey_responses", "target_states", "market_lookup"))
    inputs = select_lines_to_load(untidy.table("application_extracts")), *tables

    scores_df, crash_count = run_with_restarts(
        lambda: run_refresh(warehouse, "first", *inputs)
    )
    assert crash_count > 10
    assert_same_rows(
        scores_df, run_sql(get_standalone_sql("full_refresh"), untidy.folder)
    )

    files_before = (
        warehouse.read(schemas.RAW_APPLICATIONS).inputFiles(),
        scores_df.inputFiles(),
    )
    rerun_df = run_refresh(warehouse, "first", *inputs)
    assert (
        warehouse.read(schemas.RAW_APPLICATIONS).inputFiles(),
        rerun_df.inputFiles(),
    ) == files_before


def test_failed_transform_preserves_marts_from_previous_run(untidy, warehouse):
    untidy.link("applications", warehouse, schemas.RAW_APPLICATIONS)
    untidy.link("tract_survey", warehouse, schemas.RAW_DEMOGRAPHICS)
    transform.run_transform(warehouse, untidy.table("market_lookup"))
    relations = to_sorted_tuples(transform.describe_relations(warehouse))

    with pytest.raises(DataQualityError, match="not a number"):
        transform.run_transform(
            warehouse, untidy.table("market_lookup"), minimum=500, strict=True
        )
    with crash_before_publishing(schemas.TRACT_DENIALS), pytest.raises(SimulatedCrash):
        transform.run_transform(warehouse, untidy.table("market_lookup"), minimum=500)
    assert to_sorted_tuples(transform.describe_relations(warehouse)) == relations
    transform.run_transform(warehouse, untidy.table("market_lookup"))
    assert to_sorted_tuples(transform.describe_relations(warehouse)) == relations


def test_strict_mode_fails_only_on_invalid_input(spark, untidy, warehouse):
    valid_df = make_df(
        spark,
        "applications",
        [make_application(activity_year=" 2022", loan_amount=None)],
    )
    invalid_df = make_df(
        spark,
        "applications",
        [make_application(loan_amount="Exempt", action_taken="1.0")],
    )
    assert staging.stage_applications(valid_df, untidy.lookup, strict=True).count() == 1
    with pytest.raises(DataQualityError, match="1.0"):
        staging.stage_applications(invalid_df, untidy.lookup, strict=True)
    with pytest.raises(DataQualityError):
        raw_tables.audit_malformed_numbers(
            warehouse, valid_df.union(invalid_df), untidy.lookup, strict=True
        )
    (row,) = warehouse.read(raw_tables.MALFORMED_APPLICATIONS_TABLE).collect()
    assert row.failing_columns == ["action_taken", "loan_amount"]
    with pytest.raises(DataQualityError, match="no good landing"):
        deliveries.extract_audit(untidy.table("application_extracts"), strict=True)


def test_export_replaces_previous_export(spark, tmp_path):
    rows = [
        make_application(),
        make_denied_application(
            activity_year="2023", denial_reason_other=' a,"b"\r\n\rc '
        ),
    ]
    raw_df = make_df(spark, "applications", rows)
    lookup_df = make_df(spark, "market_lookup", [market()])
    exports.export_applications(
        exports.filter_applications(raw_df, lookup_df), str(tmp_path)
    )
    export_dir = exports.export_applications(
        exports.filter_applications(raw_df, lookup_df, actions=[3]), str(tmp_path)
    )

    exported_df = exports.read_exported_applications(spark, str(tmp_path))
    assert [row.asDict() for row in exported_df.collect()] == rows[1:]
    assert all(
        f"{export_dir}/year=2023/market={MARKET}/" in path
        for path in exported_df.inputFiles()
    )


def test_schema_inference_preserves_numeric_looking_names(spark, warehouse, tmp_path):
    survey_df = make_df(spark, "tract_survey", [tract(name="007", state_abbr="1e1")])
    exports.export_survey(survey_df.drop("b19013_001e"), str(tmp_path / "tracts"))
    reloaded_df = exports.reload_survey(warehouse, str(tmp_path / "tracts"))
    expected_columns = {
        "census_tract": F.lit("03001000100"),
        "b19013_001e": F.lit(None).cast("bigint"),
    }
    assert_same_rows(reloaded_df, survey_df.withColumns(expected_columns))


def test_slice_reload_is_idempotent_keeps_other_slices_and_quarantines_mismatches(
    spark, warehouse
):
    existing_rows = [
        make_application(derived_msa_md=code, lei="old")
        for code in (MARKET, "10002", "7", None)
    ]
    delivery_rows = [
        make_application(lei="new", request_year=2022, request_market=MARKET),
        make_application(
            lei="new", derived_msa_md="7", request_year=2022, request_market="7"
        ),
        make_application(
            lei="stray",
            derived_msa_md="10002",
            request_year=2022,
            request_market=MARKET,
        ),
    ]
    initial_df = reloads.write_partitioned_by_slice(
        warehouse, "raw", make_df(spark, "applications", existing_rows)
    )
    initial_files = initial_df.inputFiles()
    for _ in range(2):
        reloads.reload_slices(
            warehouse, "raw", make_df(spark, DELIVERY_SCHEMA, delivery_rows)
        )
        rows = to_sorted_tuples(warehouse.read("raw").select("derived_msa_md", "lei"))
        assert rows == [(None, "old"), (MARKET, "new"), ("10002", "old"), ("7", "new")]
    (unchanged_file,) = set(initial_files) & set(warehouse.read("raw").inputFiles())
    assert "10002" in unchanged_file
    assert to_sorted_tuples(warehouse.read("raw_strays").select("lei")) == [("stray",)]


def test_load_append_reload_and_transform_share_one_table(spark, warehouse):
    table_name = schemas.RAW_APPLICATIONS

    def make_lines(market_code: str, records: list[dict], *extra_columns: str):
        body = make_csv_body(records, [*schemas.APPLICATION_COLUMNS, *extra_columns])
        landings_df = make_df(
            spark,
            "application_extracts",
            [make_landing(1, body, request_market=market_code)],
        )
        return extracts.explode_landing_lines(landings_df)

    def list_files() -> set[str]:
        return set(warehouse.read(table_name).inputFiles())

    other_market_row = make_application(derived_msa_md="10002", lien="stray")
    load_applications(
        warehouse,
        make_lines(
            MARKET, [make_application(lien="1")] * 6 + [other_market_row], "lien"
        ),
    )
    files_after_load = list_files()
    append_df = extracts.parse_full_records(
        make_lines(MARKET, [make_denied_application(channel="web")] * 4, "channel")
    )
    reloads.append_applications(warehouse, table_name, append_df)
    files_after_append = list_files()
    reload_lines = make_lines(
        "10002", [make_application(derived_msa_md="10002", score="9")], "score"
    )
    reloads.reload_slices(
        warehouse, table_name, extracts.parse_full_records(reload_lines)
    )

    assert (
        files_after_load < files_after_append
        and files_after_append - list_files()
        == {path for path in files_after_load if "-10002" in path}
    )
    counts_df = (
        warehouse.read(table_name)
        .groupBy("derived_msa_md", "lien", "channel", "score")
        .count()
    )
    assert to_sorted_tuples(counts_df) == [
        (MARKET, None, "web", None, 4),
        (MARKET, "1", None, None, 6),
        ("10002", None, None, "9", 1),
    ]
    warehouse.replace(
        schemas.RAW_DEMOGRAPHICS, make_df(spark, "tract_survey", [tract()])
    )
    transform.run_transform(warehouse, make_df(spark, "market_lookup", [market()]))
    assert to_sorted_tuples(
        warehouse.read(schemas.OPPORTUNITY_SCORE).select("denial_rate")
    ) == [(0.4,)]
    double_loads.repair_double_loads(warehouse, warehouse.read(table_name))
    assert "channel" in warehouse.read(double_loads.REPAIRED_APPLICATIONS_TABLE).columns


def test_upsert_edition_is_idempotent(untidy, warehouse):
    untidy.link("tract_survey", warehouse, schemas.RAW_DEMOGRAPHICS)
    edition_df = parse_tract_records(
        untidy.table("survey_responses"), untidy.table("target_states")
    )
    first_df, second_df = (
        editions.upsert_edition(warehouse, edition_df) for _ in range(2)
    )
    assert_same_rows(second_df.drop("change_type"), first_df.drop("change_type"))
    assert {row.change_type for row in second_df.collect()} <= {"unchanged", "kept"}


def test_deliveries_apply_exactly_once_and_accumulate_to_tract_minimum(
    spark, untidy, warehouse
):
    def deliver(name, rows):
        return incremental.add_delivery(
            warehouse, name, make_df(spark, "applications", rows), untidy.lookup
        )

    assert deliver("first", [make_application()] * 8)
    assert incremental.publish_mart(warehouse).isEmpty()
    with crash_before_publishing(incremental.INCREMENTAL_COUNTS_TABLE), pytest.raises(
        SimulatedCrash
    ):
        deliver("second", [make_denied_application()] * 2)
    assert deliver("second", [make_denied_application()] * 2)
    assert not deliver("first", [make_application()] * 8)
    mart_df = incremental.publish_mart(warehouse).select(
        "total_applications", "denial_rate"
    )
    assert to_sorted_tuples(mart_df) == [(10, 0.2)]


def test_repair_halves_double_loaded_slice_and_keeps_coincidental_duplicates(
    spark, warehouse
):
    slice_rows = [make_application(lei=lei) for lei in "aabcde"]
    other_slice_rows = [
        make_application(activity_year="2023", lei=lei) for lei in "aabcdefghij"
    ]
    double_loads.repair_double_loads(
        warehouse, make_df(spark, "applications", slice_rows * 2 + other_slice_rows)
    )
    repaired_df = warehouse.read(double_loads.REPAIRED_APPLICATIONS_TABLE)
    assert_same_rows(
        repaired_df, make_df(spark, "applications", slice_rows + other_slice_rows)
    )


def test_outlier_review_table_matches_reported_counts(untidy, warehouse):
    group_keys = ["msa_md", "activity_year", "column_name"]
    summary_df = outliers.write_outlier_review(warehouse, untidy.purchases).filter(
        "outlier_count > 0"
    )
    review_counts_df = (
        warehouse.read(outliers.OUTLIER_REVIEW_TABLE).groupBy(*group_keys).count()
    )
    assert (
        to_sorted_tuples(review_counts_df)
        == to_sorted_tuples(summary_df.select(*group_keys, "outlier_count"))
        != []
    )
