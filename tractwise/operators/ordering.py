"""Skew-tolerant window operations that avoid sorting a whole group in one task.

Spark processes each window partition in a single task, which fails when one metro, lender or file
holds much of the data. These operators split each ordered group into *blocks*, apply the window
within each block, and combine the results using one summary row per block.

Assign blocks with ``with_range_blocks``, or set ``BLOCK_COLUMN`` to any value that is
non-decreasing in the sort order. Blocks remain valid after filtering rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractwise.functions import ColumnOrName
from tractwise.sources.scratch import materialize

BLOCK_COLUMN = "_block"
# A struct of block and group keys, so null keys match and the window and join share one shuffle.
_GROUP_BLOCK_COLUMN = "_group_block"


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str = "list_position",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark limits every group to
    ``k`` rows per task before the shuffle, so large groups do not need blocks.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record of each group according to ``order_by``."""
    return top_k(df, keys, [F.desc(name) for name in order_by], 1, "_place").drop(
        "_place"
    )


def flag_latest_records(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    condition: Column,
    flag_col: str,
) -> DataFrame:
    """Add a boolean ``flag_col`` marking each group's latest record that satisfies ``condition``.

    ``order_by`` must uniquely identify a row. ``df`` is read twice.
    """
    latest = get_latest_records(df.filter(condition), keys, order_by).select(
        *order_by, F.lit(True).alias(flag_col)
    )
    return df.join(latest, list(order_by), "left").fillna({flag_col: False})


def with_range_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Assign evenly sized blocks for any sort order using range partitioning.

    Range bounds are sampled, so the result is materialized to give every reader the same blocks.
    """
    partitioned = df.repartitionByRange(*keys, *order_by)
    return materialize(partitioned.withColumn(BLOCK_COLUMN, F.spark_partition_id()))


def with_running_totals(
    blocked_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    weight_cols: Sequence[str],
) -> DataFrame:
    """Add a running total and a group total for each non-negative weight column ``w``.

    ``w_through`` is the cumulative sum up to and including the current row and its ties, and
    ``w_total`` is the sum over the whole group. ``blocked_df`` is read twice.
    """
    df = _with_group_block(blocked_df, keys)
    block_window = Window.partitionBy(_GROUP_BLOCK_COLUMN).orderBy(*order_by)
    local_sums = df.withColumns(
        {f"{w}_through": F.sum(w).over(block_window) for w in weight_cols}
    )

    # Sum doubles in the same order for the block total as for the running total. Otherwise
    # rounding could make the running total decrease between blocks or not match the group total.
    dtypes = dict(df.dtypes)
    block_sums = local_sums.groupBy(_GROUP_BLOCK_COLUMN).agg(
        *[
            (F.max(f"{w}_through") if dtypes[w] == "double" else F.sum(w)).alias(w)
            for w in weight_cols
        ]
    )
    group_window = _cross_block_window(keys)
    prior_blocks = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_offsets = block_sums.select(
        _GROUP_BLOCK_COLUMN,
        *[
            F.coalesce(F.sum(w).over(prior_blocks), F.lit(0)).alias(f"_{w}_carried")
            for w in weight_cols
        ],
        *[F.sum(w).over(all_blocks).alias(f"{w}_total") for w in weight_cols],
    )
    running_totals = {
        f"{w}_through": F.col(f"_{w}_carried") + F.col(f"{w}_through")
        for w in weight_cols
    }
    return (
        local_sums.join(block_offsets, _GROUP_BLOCK_COLUMN)
        .withColumns(running_totals)
        .drop(_GROUP_BLOCK_COLUMN, *[f"_{w}_carried" for w in weight_cols])
    )


def with_nearest_values(
    blocked_df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add the previous and next non-null values as ``<value_col>_before`` and ``<value_col>_after``.

    This is equivalent to lag and lead if the column has no nulls, and to an as-of join if it is
    set only on the rows to match. ``order_by`` must be unique within a group. ``blocked_df`` is
    read twice.
    """

    def previous_non_null(column: str, window) -> Column:
        return F.last(column, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    df = _with_group_block(blocked_df, keys)
    sort_key = F.when(F.col(value_col).isNotNull(), F.struct(*order_by))
    boundary_values = df.groupBy(_GROUP_BLOCK_COLUMN).agg(
        F.min_by(value_col, sort_key).alias("_first"),
        F.max_by(value_col, sort_key).alias("_last"),
    )
    cross_block_values = boundary_values.select(
        _GROUP_BLOCK_COLUMN,
        previous_non_null("_last", _cross_block_window(keys)).alias("_before"),
        previous_non_null("_first", _cross_block_window(keys, backwards=True)).alias(
            "_after"
        ),
    )
    block_window = Window.partitionBy(_GROUP_BLOCK_COLUMN)
    asc_window = block_window.orderBy(*order_by)
    desc_window = block_window.orderBy(*map(F.desc, order_by))
    nearest_cols = {
        f"{value_col}_before": F.coalesce(
            previous_non_null(value_col, asc_window), "_before"
        ),
        f"{value_col}_after": F.coalesce(
            previous_non_null(value_col, desc_window), "_after"
        ),
    }
    joined = df.join(cross_block_values, _GROUP_BLOCK_COLUMN)
    return joined.withColumns(nearest_cols).drop(
        _GROUP_BLOCK_COLUMN, "_before", "_after"
    )


def _with_group_block(blocked_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return blocked_df.withColumn(_GROUP_BLOCK_COLUMN, F.struct(BLOCK_COLUMN, *keys))


def _cross_block_window(keys: Sequence[str], backwards: bool = False):
    """Return a window over each group's per-block summary rows, ordered by block."""
    block = F.col(_GROUP_BLOCK_COLUMN)[BLOCK_COLUMN]
    group_cols = [F.col(_GROUP_BLOCK_COLUMN)[key] for key in keys]
    return Window.partitionBy(*group_cols).orderBy(block.desc() if backwards else block)
