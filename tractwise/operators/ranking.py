"""Ranks and quantiles over groups of any size.

Exact results are computed from counts per distinct value. This avoids skew from ties: a value
shared by most rows is aggregated into one row before the first shuffle.
"""

import json
import math
from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tractwise.functions import array_literal
from tractwise.functions.numbers import sum_columns, total
from tractwise.operators.joins import BROADCAST_ROWS, join_null_safe
from tractwise.operators.ordering import with_running_totals, with_range_blocks
from tractwise.operators.reshaping import get_shuffle_partitions
from tractwise.sources.scratch import materialize

# Target number of rows per tile, the subset of a group that is ranked in one batch.
TILE_ROWS = 40_000

_ROWS_PER_PARTITION = 1_000_000
_MIN_GROUPS_PER_TASK = 8
_SAMPLES_PER_RANGE = 1000
_SKETCH_QUANTILES = 511
_SKETCH_ACCURACY = 2000


def with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], value_col: str, *weight_cols: str
) -> DataFrame:
    """Add running totals by ascending ``value_col`` to a table with one row per group and value."""
    return with_running_totals(
        with_range_blocks(counts, keys, [value_col]), keys, [value_col], weight_cols
    )


def with_rank_counts(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    broadcast_rows: int = BROADCAST_ROWS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Add ``<column>_below`` for each numeric column, and the group size as ``group_rows``.

    ``<column>_below`` counts the rows in the group with a smaller value, with nulls first. It
    equals SQL's ``rank() - 1``. ``df`` is read more than once, so materialize it if it is costly.

    If no column has more than about ``broadcast_rows`` distinct values across all groups, the rows
    are not shuffled. Otherwise they are shuffled once, in tiles of about ``tile_rows``.
    """
    stats = _collect_size_stats(df, columns, keys)
    if max(stats.distinct) > broadcast_rows:
        return _with_tiled_rank_counts(df, columns, keys, stats, tile_rows)
    value_ranks = _rank_value_counts(_count_values(df, keys, columns), keys)

    def join_ranks(acc: DataFrame, name: str) -> DataFrame:
        lookup = value_ranks.filter(
            F.col("_column") == list(columns).index(name)
        ).select(*keys, "_value", F.col("_below").alias(f"{name}_below"), "group_rows")
        acc = acc.drop("group_rows").withColumn("_value", F.col(name).cast("double"))
        return join_null_safe(acc, F.broadcast(lookup), [*keys, "_value"], "left").drop(
            "_value"
        )

    return reduce(join_ranks, columns, df)


def percent_rank(column: str) -> Column:
    """Return the fraction of the group's other rows that have a smaller value.

    Requires the columns added by ``with_rank_counts``.
    """
    return F.col(f"{column}_below") / F.greatest(F.col("group_rows") - 1, F.lit(1))


def exact_quantiles(
    value_col: str, weight_col: str, fractions: Mapping[str, float]
) -> list[Column]:
    """Return aggregate expressions for exact, linearly interpolated quantiles.

    Requires the columns added by ``with_cumulative_counts``. Spark's ``percentile`` gives the same
    results but collects all of a group's values in one buffer.
    """

    def value_at(position: Column) -> Column:
        return F.min(
            F.when(F.col(f"{weight_col}_through") > position, F.col(value_col))
        )

    def quantile(fraction: float) -> Column:
        position = (F.col(f"{weight_col}_total") - 1) * fraction
        low = value_at(F.floor(position))
        high = value_at(F.ceil(position))
        high_weight = F.max(position - F.floor(position))
        return F.when(low == high, low).otherwise(
            low * (1 - high_weight) + high * high_weight
        )

    return [quantile(fraction).alias(name) for name, fraction in fractions.items()]


def with_approx_percent_ranks(df: DataFrame, rank_cols: Mapping[str, str]) -> DataFrame:
    """Add approximate percent ranks, accurate to 0.005, without shuffling the rows.

    ``rank_cols`` maps each output column to the column it ranks. A sketch provides evenly spaced
    quantiles, and each rank is estimated from the number of quantiles below the row's value. Ties
    get the same rank and nulls get 0. ``df`` is read twice.
    """
    midpoints = array_literal(
        [(index + 0.5) / _SKETCH_QUANTILES for index in range(_SKETCH_QUANTILES)],
        "array<double>",
    )
    sketches = [
        F.struct(
            F.count(name), F.percentile_approx(name, midpoints, _SKETCH_ACCURACY)
        ).alias(name)
        for name in rank_cols.values()
    ]
    summary = df.agg(F.count("*").alias("all_rows"), *sketches).first()
    steps = F.lit(
        [2**power for power in reversed(range(_SKETCH_QUANTILES.bit_length()))]
    )

    def estimate_rank(name: str) -> Column:
        non_null_count, quantile_values = summary[name]
        quantiles = array_literal(quantile_values or [], "array<double>")

        def bisect(acc: Column, step: Column) -> Column:
            return acc + F.when(
                F.get(quantiles, acc + step - 1) < F.col(name), step
            ).otherwise(0)

        quantiles_below = F.aggregate(steps, F.lit(0), bisect)
        rows_below = F.rint(quantiles_below * (non_null_count / _SKETCH_QUANTILES)) + (
            summary.all_rows - non_null_count
        )
        rank = F.least(rows_below / max(summary.all_rows - 1, 1), F.lit(1.0))
        return F.when(F.col(name).isNull(), 0.0).otherwise(rank)

    return df.withColumns(
        {rank_col: estimate_rank(name) for rank_col, name in rank_cols.items()}
    )


def _collect_size_stats(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> Row:
    """Collect row and group counts, the largest group size and approximate distinct counts."""
    estimates = [F.approx_count_distinct(name, 0.1) + 1 for name in columns]
    groups = df.groupBy(*keys).agg(
        F.count("*").alias("_rows"), F.array(*estimates).alias("_n")
    )
    distinct_counts = [
        total(F.least(F.col("_n")[index], "_rows")) for index in range(len(columns))
    ]
    return groups.agg(
        total("_rows").alias("rows"),
        F.count("*").alias("groups"),
        F.max("_rows").alias("largest"),
        F.array(*distinct_counts).alias("distinct"),
    ).first()


def _count_values(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    values = F.posexplode(F.array(*[F.col(name).cast("double") for name in columns]))
    unpivoted = df.select(*keys, values.alias("_column", "_value"))
    return unpivoted.groupBy(*unpivoted.columns).count()


def _rank_value_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the rows ``_below`` each value and ``group_rows`` from ``_count_values`` output."""
    group_keys = [*keys, "_column"]
    rows_below = (F.col("count_through") - F.col("count")).alias("_below")
    totals = with_cumulative_counts(counts, group_keys, "_value", "count")
    return materialize(
        totals.select(
            *group_keys, "_value", rows_below, F.expr("count_total as group_rows")
        )
    )


def _with_tiled_rank_counts(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    stats: Row,
    tile_rows: int,
) -> DataFrame:
    """Add rank counts by range-partitioning each group on the highest-cardinality column.

    That column is ranked within each tile and offset by the row count of earlier ranges, so it
    needs no lookup table. For the other columns, a tile receives only the ranks of its own values.
    """
    range_col = columns[stats.distinct.index(max(stats.distinct))]
    df = df.drop("group_rows")
    tiled = _with_range_buckets(
        df, range_col, math.ceil(stats.largest / tile_rows), stats.rows
    )
    tile_keys = [*keys, "_range", "_slice"]
    value_keys = [*keys, "_column", "_value"]
    count_cols = ["_range" if name == range_col else name for name in columns]
    counts = materialize(_count_values(tiled, tile_keys, count_cols))
    value_ranks = _rank_value_counts(
        counts.groupBy(*value_keys).agg(*sum_columns("count")), keys
    )
    sorted_ranks = [
        F.sort_array(F.collect_list(F.when(F.col("_column") == index, F.col("_below"))))
        for index in range(len(columns))
    ]
    summary = F.struct(
        F.array(*sorted_ranks).alias("below"), F.max("group_rows").alias("group_rows")
    )
    # Serialize as JSON, because Spark is very slow to convert a mostly null nested column to Arrow.
    summaries = (
        join_null_safe(counts, value_ranks.hint("merge"), value_keys)
        .groupBy(*tile_keys)
        .agg(F.to_json(summary).alias("_summary"))
    )

    # Groups often contain the same entities, so co-locating them improves shuffle compression.
    group_bucket = F.pmod(
        F.hash(F.lit(0), *keys), F.lit(math.ceil(stats.groups / _MIN_GROUPS_PER_TASK))
    )
    num_partitions = max(
        get_shuffle_partitions(df), math.ceil(stats.rows / _ROWS_PER_PARTITION)
    )
    partitioned = (
        tiled.unionByName(summaries, allowMissingColumns=True)
        .withColumn("_lane", group_bucket)
        .repartition(num_partitions, "_lane", "_range", "_slice")
        .withColumns({f"_{name}_value": F.col(name).cast("double") for name in columns})
    )
    input_cols = df.columns
    rank_cols = [*[f"{name}_below" for name in columns], "group_rows"]

    # Nested so that it is pickled by value and executors do not need this package installed.
    def rank_tile(table: pa.Table) -> pa.Table:
        tile_summary = json.loads(table["_summary"].drop_null()[0].as_py())
        table = table.drop_columns("_summary").filter(table["_summary"].is_null())
        result = table.select(input_cols)
        for name, rows_below in zip(columns, tile_summary["below"]):
            values = table[f"_{name}_value"]
            rows_below = np.array(rows_below, np.int64)
            dense_ranks = np.zeros(len(values), np.int64)
            _, non_null_ranks = np.unique(
                values.drop_null().to_numpy(), return_inverse=True
            )
            dense_ranks[values.is_valid().to_numpy()] = non_null_ranks + (
                values.null_count > 0
            )
            if name == range_col:
                tie_counts = np.bincount(dense_ranks)
                rows_below = rows_below[0] + np.cumsum(tie_counts) - tie_counts
            result = result.append_column(
                f"{name}_below", pa.array(rows_below[dense_ranks])
            )
        return result.append_column(
            "group_rows", pa.repeat(tile_summary["group_rows"], len(result))
        )

    fields = [
        *partitioned.select(*input_cols).schema,
        *[StructField(name, LongType()) for name in rank_cols],
    ]
    return partitioned.groupBy(*tile_keys, "_lane").applyInArrow(
        rank_tile, StructType(fields)
    )


def _with_range_buckets(
    df: DataFrame, column: str, num_ranges: int, row_count: int
) -> DataFrame:
    """Add a ``_range`` bucket that is non-decreasing in ``column``, and a ``_slice`` salt.

    Boundaries are sampled and only affect load balancing. Each boundary value gets its own bucket,
    as do null and NaN. All rows in such a bucket tie, so a hot value can be salted across slices.
    """
    # Adding zero normalizes -0.0 to 0.0.
    normalized = df.withColumn("_value", F.col(column).cast("double") + 0.0)
    sample = normalized.sample(
        min(1.0, _SAMPLES_PER_RANGE * num_ranges / row_count), seed=0
    )
    quantiles = sample.approxQuantile(
        "_value", [i / num_ranges for i in range(num_ranges)], 0.1 / num_ranges
    )
    bounds = {0.0, *filter(math.isfinite, quantiles)}
    splits = sorted(
        {-math.inf, math.inf, *bounds, *(math.nextafter(b, math.inf) for b in bounds)}
    )
    bucketizer = Bucketizer(
        splits=splits, inputCol="_value", outputCol="_range", handleInvalid="keep"
    )
    is_tied = F.isnull("_value") | F.isnan("_value") | F.col("_value").isin(*bounds)
    salt = F.when(
        is_tied, F.pmod(F.xxhash64(*df.columns), F.lit(num_ranges))
    ).otherwise(0)
    return bucketizer.transform(normalized).withColumn("_slice", salt).drop("_value")
