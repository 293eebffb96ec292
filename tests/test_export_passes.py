"""Test how many times an export scans the applications table."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.building import MARKET, make_application, make_denied_application, market
from tests.comparing import to_sorted_tuples
from tractwise.plans.dataset import Dataset
from tractwise.plans.maintenance.queries import application_slice_export
from tractwise.sources.csv_files import read_csv, write_csv


@pytest.fixture
def rows_read(spark, monkeypatch):
    """Return an accumulator that counts rows read from a dataset's applications table."""
    accumulator = spark.sparkContext.accumulator(0)
    original_table = Dataset.table
    count_row_udf = F.udf(
        lambda: accumulator.add(1) is None, "boolean"
    ).asNondeterministic()

    def instrumented_table(data, name):
        return (
            original_table(data, name).filter(count_row_udf())
            if name == "applications"
            else original_table(data, name)
        )

    monkeypatch.setattr(Dataset, "table", instrumented_table)
    return accumulator


def test_export_with_few_markets_scans_once_despite_invalid_rows(
    spark, dataset_of, rows_read
):
    valid_rows = [
        make_application(),
        make_application(),
        make_denied_application(activity_year="2023", lei=None),
    ]
    # The malformed codes are synthetic test data.
    invalid_rows = [
        {},
        make_application(activity_year="2022 "),
        make_application(action_taken="03"),
    ]
    invalid_rows += [
        make_application(derived_msa_md=code)
        for code in (None, "", "N/A", f"0{MARKET}")
    ]
    lookup_rows = [market()] * 100 + [market("N/A"), market(None)]
    data = dataset_of(applications=valid_rows + invalid_rows, market_lookup=lookup_rows)

    exported = application_slice_export(spark, data.folder).collect()
    assert Counter(map(tuple, exported)) == Counter(
        tuple(row.values()) for row in valid_rows
    )
    assert rows_read.value == len(valid_rows + invalid_rows)


def test_export_with_many_markets_scans_once_to_count_and_once_to_write(
    spark, dataset_of, rows_read
):
    codes = [str(code) for code in range(20000, 20130)]
    rows = [make_application(derived_msa_md=code) for code in codes]
    data = dataset_of(applications=rows, market_lookup=[market(code) for code in codes])

    exported = application_slice_export(spark, data.folder).collect()
    assert sorted(row.derived_msa_md for row in exported) == codes
    assert rows_read.value == 2 * len(rows)


@pytest.mark.parametrize("markets", [0, 1, 130])
@pytest.mark.parametrize("rows", [[], [make_application()]])
def test_export_is_empty_when_no_rows_match(spark, dataset_of, markets, rows):
    lookup_rows = [market(str(20000 + i)) for i in range(markets)]
    data = dataset_of(applications=rows, market_lookup=lookup_rows)
    assert application_slice_export(spark, data.folder).isEmpty()


def test_writes_all_partitions_when_partition_count_is_underestimated(spark, tmp_path):
    df = spark.range(500, numPartitions=1).withColumn("key", F.col("id") % 130)
    write_csv(
        df, str(tmp_path / "out"), ["id"], partition_by=["key"], possible_folders=1
    )
    assert to_sorted_tuples(
        read_csv(spark, str(tmp_path / "out"), "id bigint")
    ) == to_sorted_tuples(df.select("id"))
