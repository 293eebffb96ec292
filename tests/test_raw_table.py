"""Tests for writing a table partitioned by slice: shuffle volume and malformed row handling."""

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from tests.building import (
    MARKET,
    make_application,
    make_csv_body,
    make_df,
    make_landing,
)
from tractwise.plans.ingest.raw_table import (
    IRREGULAR_PARTITION,
    PART,
    SLICE,
    YEAR,
    RawTable,
)
from tractwise.plans.maintenance.queries import raw_table_append
from tractwise.plans.maintenance.reloads import write_partitioned_by_slice
from tractwise.schemas import INPUT_SCHEMAS

MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
APPLICATIONS_WITH_YEAR_SCHEMA = f"{INPUT_SCHEMAS['applications']}, {YEAR} int"


def make_market_applications(first_code: int, num_markets: int) -> list[dict]:
    return [
        make_application(derived_msa_md=str(first_code + i)) for i in range(num_markets)
    ]


@pytest.fixture
def shuffled_rows(spark, monkeypatch, capsys):
    """Record the row count of each applications write that involves a shuffle."""
    row_counts = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        df = writer._df
        if SLICE in df.columns:
            capsys.readouterr()
            df.explain()
            if "Exchange hashpartitioning" in capsys.readouterr().out:
                row_counts.append(df.count())
            else:
                # A task that reaches the concurrent writer limit sorts all its remaining rows.
                assert df.select(YEAR, SLICE).distinct().count() < int(
                    spark.conf.get(MAX_WRITERS_CONF)
                )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return row_counts


def test_largest_slices_are_written_without_shuffle(spark, warehouse, shuffled_rows):
    original_max_writers = spark.conf.get(MAX_WRITERS_CONF)
    null_market_rows = [make_application(derived_msa_md=None)] * 50
    rows = (
        make_market_applications(20000, 9)
        + make_market_applications(30000, 31) * 2
        + null_market_rows
    )
    stored_df = write_partitioned_by_slice(
        warehouse, "raw", make_df(spark, "applications", rows).coalesce(1)
    )

    assert shuffled_rows == [9]
    assert stored_df.count() == len(rows)
    assert spark.conf.get(MAX_WRITERS_CONF) == original_max_writers


def test_each_request_year_of_a_slice_counts_toward_writer_limit(
    spark, warehouse, shuffled_rows
):
    years = range(2000, 2034)
    df = make_df(
        spark,
        APPLICATIONS_WITH_YEAR_SCHEMA,
        [make_application(request_year=year) for year in years],
    )
    stored_df = write_partitioned_by_slice(warehouse, "raw", df)

    assert shuffled_rows == [2]
    assert sorted(stored_df.select(YEAR, SLICE).collect()) == [
        (y, f"2022-{MARKET}") for y in years
    ]


@pytest.mark.parametrize("larger_slices", [0, 32])
def test_malformed_and_duplicate_rows_match_repartitioned_write(
    spark, warehouse, larger_slices
):
    # The malformed years and markets are synthetic test values.
    malformed = [
        make_application(activity_year=year)
        for year in (None, "", "FY23", "2022 ", "2022/2")
    ]
    malformed += [
        make_application(derived_msa_md=market)
        for market in (None, "", "N/A", f"0{MARKET}")
    ]
    rows = [*malformed, {}, make_application()] * 2 + make_market_applications(
        30000, larger_slices
    ) * 25
    df = make_df(spark, "applications", rows).coalesce(1)
    raw_table = RawTable(warehouse, "regrouped")

    actual = write_partitioned_by_slice(warehouse, "raw", df).drop(PART).collect()
    expected = raw_table.publish([raw_table.write_regrouped(df)]).drop(PART).collect()
    assert Counter(actual) == Counter(expected) and len(actual) == len(rows)
    assert (
        Counter((row[YEAR], row[SLICE]) for row in actual)[0, IRREGULAR_PARTITION] == 20
    )


def test_writing_empty_dataframe_truncates_table(spark, warehouse):
    write_partitioned_by_slice(
        warehouse, "raw", make_df(spark, "applications", [make_application()])
    )
    assert write_partitioned_by_slice(
        warehouse, "raw", make_df(spark, "applications", [])
    ).isEmpty()


def test_append_to_few_slices_shuffles_only_irregular_rows(
    spark, dataset_of, shuffled_rows
):
    row_2023 = make_application(activity_year="2023")
    null_market_row = make_application(derived_msa_md=None)
    dataset = dataset_of(
        applications=[
            make_application(),
            make_application(),
            row_2023,
            null_market_row,
            {},
        ],
        application_extracts=[
            make_landing(
                1,
                make_csv_body([row_2023, row_2023, null_market_row]),
                request_year=2023,
            )
        ],
    )

    assert set(raw_table_append(spark, dataset.folder).collect()) == {
        ("2022", MARKET, 2, 0, 2),
        ("2023", MARKET, 1, 2, 3),
        ("2022", None, 1, 1, 2),
        (None, None, 1, 0, 1),
    }
    assert shuffled_rows == [1]
