"""Column expressions that use only Spark built-in functions and run in the JVM."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def array_literal(value: list, data_type: str) -> Column:
    """Build a large or nested array literal, avoiding the JVM call per element made by ``lit``."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so that downstream filters do not recompute a costly expression.

    Select the result as a top-level column. Spark pushes a filter below a projection by inlining
    the projected expression, but does not do so for a generator, even one that emits a single row.
    """
    return F.explode(F.array(value))
