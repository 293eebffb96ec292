"""Fixed-point iteration: apply a DataFrame transformation to a model table until it converges."""

import warnings
from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from tractwise.sources.scratch import materialize_with_metrics

_STEPS_PER_JOB = 6


def iterate_until_converged(
    table: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    change: Column,
    tolerance: float,
    max_steps: int,
) -> DataFrame:
    """Apply ``step`` until the aggregate ``change`` is within ``tolerance``.

    Warns and returns the last result if it has not converged after ``max_steps``.

    The size of ``table`` must be bounded by the model, not the corpus. It is coalesced to a single
    partition so that the window functions of several steps run as one job without a shuffle.
    """
    for steps_done in range(0, max_steps, _STEPS_PER_JOB):
        table = table.coalesce(1)
        for _ in range(min(_STEPS_PER_JOB, max_steps - steps_done)):
            table = step(table)
        table, metrics = materialize_with_metrics(table, change=change)
        if (metrics["change"] or 0) <= tolerance:
            return table
    warnings.warn(
        f"the fit was still changing after {max_steps} steps", RuntimeWarning, 2
    )
    return table


def iterate_until_converged_distributed(
    table: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    change: Column,
    tolerance: float,
    max_steps: int,
) -> DataFrame:
    """Distributed variant of ``iterate_until_converged`` for tables of any size.

    The table stays partitioned and is materialized after each step.
    """
    for _ in range(max_steps):
        table, metrics = materialize_with_metrics(step(table), change=change)
        if (metrics["change"] or 0) <= tolerance:
            return table
    warnings.warn(
        f"the fit was still changing after {max_steps} steps", RuntimeWarning, 2
    )
    return table
