"""Deterministic random sampling that does not depend on row order."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.functions import ColumnOrName
from tractwise.functions.statistics import uniform_draw
from tractwise.functions.text import serialize_row
from tractwise.operators.joins import join_null_safe
from tractwise.operators.ordering import top_k
from tractwise.sources.scratch import materialize


def stratified_sample(
    df: DataFrame, strata: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample up to ``size`` rows from each stratum, uniformly and without replacement.

    Adds ``draw_number`` and ``stratum_size``. Each row gets an exponentially distributed sort key,
    and the smallest keys are selected. Duplicate rows hash identically, so they are counted and
    only their first ``size`` order statistics are generated, as cumulative sums of their spacings.
    """
    row_counts = materialize(df.groupBy(*df.columns).agg(F.count("*").alias("_copies")))

    def add_spacing(acc: Column, copy_index: Column) -> Column:
        return acc - F.log(uniform_draw(seed, "_row", copy_index)) / (
            F.col("_copies") - copy_index
        )

    candidates = (
        row_counts.withColumn("_row", serialize_row(*df.columns))
        .withColumn(
            "_copy",
            F.explode(F.sequence(F.lit(0), F.least("_copies", F.lit(size)) - 1)),
        )
        .withColumn(
            "_wait", F.aggregate(F.sequence(F.lit(0), "_copy"), F.lit(0.0), add_spacing)
        )
    )
    sampled = top_k(candidates, strata, ["_wait", "_row"], size, "draw_number")
    stratum_sizes = row_counts.groupBy(*strata).agg(
        F.sum("_copies").alias("stratum_size")
    )
    return join_null_safe(
        sampled.select(*df.columns, "draw_number"), stratum_sizes, strata
    )


def poisson_draws(
    mean: ColumnOrName, count: int, seed: int, *key_cols: ColumnOrName
) -> Column:
    """Return an array of ``count`` exact Poisson draws, seeded by ``seed`` and ``key_cols``."""

    @F.pandas_udf("array<bigint>")
    def sample_poisson(means: pd.Series, row_seeds: pd.Series) -> pd.Series:
        generators = map(np.random.default_rng, row_seeds.to_numpy().view(np.uint64))
        return pd.Series(
            [rng.poisson(mean, count) for rng, mean in zip(generators, means)]
        )

    return sample_poisson(mean, F.xxhash64(F.lit(seed), *key_cols))
