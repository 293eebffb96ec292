"""Fit a small logistic regression per group, for many groups of any size at once.

Newton's method only needs sums over the rows, so one aggregation per iteration covers all groups
and no group is collected in a single task. Coefficients stay in a DataFrame between iterations.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.errors import ConvergenceError
from tractwise.operators.joins import BROADCAST_ROWS, salted_join_summary
from tractwise.sources.scratch import materialize_with_metrics

MAX_STEPS = 200

_SUM_COLUMNS = ["likelihood", "gradient", "curvature"]


def fit_logistic(
    df: DataFrame,
    key: str,
    feature_cols: Sequence[str],
    label_col: str,
    penalty: float = 1.0,
    tolerance: float = 1e-3,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Fit one model per ``key`` and return its ``rows``, ``positives`` and ``coefficients``.

    ``key`` must not be null. The coefficients, intercept first, maximise the log likelihood of the
    boolean ``label_col`` minus ``penalty`` / 2 times their squared L2 norm, to within
    ``tolerance``. ``df`` is read once per iteration, and is shuffled only while more than
    ``broadcast_rows`` groups have not converged.
    """
    base_log_odds = F.expr("ln((positives + 1) / (rows - positives + 1))")
    initial_coefs = F.array(base_log_odds, *[F.lit(0.0)] * len(feature_cols))
    fits = (
        df.groupBy(key)
        .agg(F.count("*").alias("rows"), F.count_if(label_col).alias("positives"))
        .withColumns(
            {
                "coefficients": initial_coefs,
                "best": initial_coefs,
                "best_objective": F.lit(-np.inf),
            }
        )
        .withColumn("is_pending", F.lit(True))
    )
    predictors = [F.lit(1.0), *map(F.col, feature_cols)]
    log_odds = sum(
        F.col("coefficients")[index] * value for index, value in enumerate(predictors)
    )
    aggregates = _newton_aggregates(predictors, F.col(label_col).cast("double"))
    for _ in range(MAX_STEPS):
        fits, metrics = materialize_with_metrics(fits, pending=F.count_if("is_pending"))
        if not metrics["pending"]:
            return fits.select(key, "rows", "positives", "coefficients")
        pending_fits = fits.filter("is_pending").select(key, "rows", "coefficients")
        if metrics["pending"] <= broadcast_rows:
            joined = df.join(F.broadcast(pending_fits), key)
        else:
            joined = salted_join_summary(
                df, pending_fits, [key], "rows", df.columns, "inner"
            )
        sums = (
            joined.withColumn("_log_odds", log_odds)
            .withColumn("_chance", 1 / (1 + F.exp(-F.col("_log_odds"))))
            .groupBy(key)
            .agg(*aggregates)
        )
        fits = _newton_step(fits.join(sums, key, "left"), penalty, tolerance)
    raise ConvergenceError(
        f"{metrics['pending']} logistic fits are open after {MAX_STEPS} steps"
    )


def _newton_step(fits: DataFrame, penalty: float, tolerance: float) -> DataFrame:
    """Take a Newton step for each pending fit, or halve the last step if the objective worsened."""

    # Nested so they are serialized with the task and executors don't need this package installed.
    def compute_update(fit: dict) -> dict:
        coefs = np.array(fit["coefficients"])
        gradient = np.array(fit["gradient"]) - penalty * coefs
        # The penalty makes the objective strongly concave, so the gradient norm bounds the error.
        if np.linalg.norm(gradient) <= penalty * tolerance:
            return {"is_pending": False}
        objective = fit["likelihood"] - penalty * coefs @ coefs / 2
        if objective < fit["best_objective"] - 1e-9 * abs(objective):
            return {"coefficients": (coefs + fit["best"]) / 2}
        hessian = np.zeros((len(gradient), len(gradient)))
        hessian[np.triu_indices(len(gradient))] = fit["curvature"]
        eigvals, eigvecs = np.linalg.eigh(hessian, UPLO="U")
        next_coefs = coefs + eigvecs @ (
            eigvecs.T @ gradient / (np.maximum(eigvals, 0) + penalty)
        )
        return {"coefficients": next_coefs, "best": coefs, "best_objective": objective}

    def update_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            updated = [
                fit | compute_update(fit) if fit["is_pending"] else fit
                for fit in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(
                updated, batch.drop_columns(_SUM_COLUMNS).schema
            )

    return fits.mapInArrow(update_batches, fits.drop(*_SUM_COLUMNS).schema)


def _newton_aggregates(predictors: list[Column], label: Column) -> list[Column]:
    log_odds = F.col("_log_odds")
    prob = F.col("_chance")
    softplus = F.greatest(log_odds, F.lit(0.0)) + F.log1p(F.exp(-F.abs(log_odds)))
    products = [a * b for a, b in combinations_with_replacement(predictors, 2)]
    return [
        F.sum(label * log_odds - softplus).alias("likelihood"),
        F.array(*[F.sum((label - prob) * value) for value in predictors]).alias(
            "gradient"
        ),
        F.array(*[F.sum(prob * (1 - prob) * value) for value in products]).alias(
            "curvature"
        ),
    ]
