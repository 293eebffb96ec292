"""Helpers for comparing Spark results with reference SQL results."""

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tractwise.catalog import get_standalone_sql
from tractwise.schemas import INPUT_SCHEMAS


def run_sql(sql: str, data_dir) -> pa.Table:
    """Run a SQL statement in DuckDB, with a view for each input table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def run_named_sql(name: str, dataset) -> pd.DataFrame:
    """Run a named SQL file on a dataset to get the input for a brute-force check."""
    return run_sql(get_standalone_sql(name), dataset.folder).to_pandas()


def run_named_query(query, dataset) -> pd.DataFrame:
    """Run a named query's function on a dataset and return the result as a pandas DataFrame."""
    return query(dataset.spark, dataset.folder).toArrow().to_pandas()


def to_sorted_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows as tuples in a canonical order, so equal results sort identically."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    floats_last = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema.types[i]),
    )
    return sorted(rows, key=lambda row: [_sort_key(row[i]) for i in floats_last])


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _sort_key(value):
    if value is None:
        return (0, 0)
    return (1, round(value, 6) if isinstance(value, float) else value)


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected
