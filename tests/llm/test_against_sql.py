"""Check the queries that have a plain SQL equivalent against DuckDB on the sample documents."""

import duckdb
import pytest

from tests.comparing import assert_same_rows
from tractwise.llm import plain_sql, queries


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.benchmark_contamination, plain_sql.BENCHMARK_CONTAMINATION),
        (queries.repeated_passages, plain_sql.REPEATED_PASSAGES),
        (queries.near_duplicate_classes, plain_sql.NEAR_DUPLICATE_CLASSES),
    ],
    ids=["contamination", "passages", "near duplicates"],
)
def test_query_matches_reference_sql(sample, query, sql):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{sample.path(table)}')"
            )
        expected = connection.sql(sql).to_arrow_table()
    assert_same_rows(query(sample.spark, sample.folder), expected)
