"""Ridge regression on two crossed categorical factors of arbitrary cardinality.

Given the row effects, the optimal column effects are a weighted mean. Substituting them leaves a
linear system in the row effects alone, which is solved with the conjugate gradient variant of
Chronopoulos and Gear (1989) in one job per iteration. All vectors are DataFrames; only their
inner products are collected to the driver.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.errors import ConvergenceError
from tractwise.operators.joins import checkpoint_lookup
from tractwise.sources.scratch import materialize, materialize_with_metrics

MAX_STEPS = 500


def fit_crossed_effects(
    cells: DataFrame, penalty: float, tolerance: float
) -> tuple[DataFrame, DataFrame]:
    """Return the (``row``, ``effect``) and (``column``, ``effect``) that minimise the ridge loss.

    ``cells`` has one record per ``row`` and ``column``, with the observation count ``n`` and the
    summed response ``y``; it is read twice. Every effect is within ``tolerance`` of the optimum:
    each equation is diagonally dominant by a known ``margin``, so the error is bounded by the
    largest ratio of a residual to its margin.
    """
    column_totals = cells.groupBy("column").agg(
        (F.sum("n") + penalty).alias("column_weight"), F.sum("y").alias("column_y")
    )
    share = F.col("n") / F.col("column_weight")
    cells = materialize(
        cells.join(checkpoint_lookup(column_totals), "column").withColumn(
            "share", share
        )
    )
    initial_state = cells.groupBy("row").agg(
        (F.sum("n") + penalty).alias("weight"),
        (F.sum(F.col("n") * (1 - F.col("share"))) + penalty).alias("diagonal"),
        ((F.sum("share") + 1) * penalty).alias("margin"),
        F.sum(F.col("y") - F.col("share") * F.col("column_y")).alias("residual"),
    )
    row_effects = _solve(cells, materialize(initial_state), tolerance)
    weighted_residual = (F.col("y") - F.col("n") * F.col("effect")) / F.col(
        "column_weight"
    )
    by_column = cells.join(row_effects, "row").groupBy("column")
    return row_effects, by_column.agg(F.sum(weighted_residual).alias("effect"))


def _solve(cells: DataFrame, initial_state: DataFrame, tolerance: float) -> DataFrame:
    residual = F.col("residual")
    matvec = F.col("image")
    preconditioned = residual / F.col("diagonal")
    state = initial_state.withColumns(
        dict.fromkeys(["effect", "direction", "direction_image"], F.lit(0.0))
    )
    prev_norm = prev_alpha = float("inf")
    for _ in range(MAX_STEPS):
        state, metrics = materialize_with_metrics(
            _with_matvec_product(cells, state, preconditioned),
            norm=F.sum(residual * preconditioned),
            curvature=F.sum(matvec * preconditioned),
            worst=F.max(F.abs(residual) / F.col("margin")),
        )
        if (metrics["worst"] or 0) <= tolerance:
            return state.select("row", "effect")
        beta = metrics["norm"] / prev_norm
        alpha = metrics["norm"] / (
            metrics["curvature"] - beta * metrics["norm"] / prev_alpha
        )
        direction = preconditioned + beta * F.col("direction")
        direction_matvec = matvec + beta * F.col("direction_image")
        state = state.withColumns(
            {
                "direction": direction,
                "direction_image": direction_matvec,
                "effect": F.col("effect") + alpha * direction,
                "residual": residual - alpha * direction_matvec,
            }
        )
        prev_norm, prev_alpha = metrics["norm"], alpha
    raise ConvergenceError(f"the effects have not settled after {MAX_STEPS} steps")


def _with_matvec_product(
    cells: DataFrame, state: DataFrame, vector: Column
) -> DataFrame:
    """Add ``image``, the product of the system matrix and ``vector`` (one value per ``row``)."""
    values = state.select("row", vector.alias("value"))
    by_column = cells.join(values, "row").groupBy("column")
    column_sums = by_column.agg(F.sum(F.col("n") * F.col("value")).alias("value"))
    by_row = cells.join(checkpoint_lookup(column_sums), "column").groupBy("row")
    absorbed = by_row.agg(F.sum(F.col("share") * F.col("value")).alias("absorbed"))
    matvec = F.col("weight") * vector - F.col("absorbed")
    return state.join(absorbed, "row").withColumn("image", matvec).drop("absorbed")
