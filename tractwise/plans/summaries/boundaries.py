"""Year-over-year comparisons across a census tract boundary change."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.functions.lending import OUTCOME_COUNT_COLUMNS, outcome_counts
from tractwise.functions.numbers import ratio, sum_columns
from tractwise.operators.joins import (
    checkpoint_lookup,
    tiled_join,
    with_previous_period,
)
from tractwise.plans.marts.denials import TRACT_KEYS
from tractwise.sources.scratch import materialize

# The first year in which applications are filed under the new tracts.
BOUNDARY_CHANGE_YEAR = 2023


def allocate_counts_to_new_tracts(
    purchases: DataFrame,
    crosswalk: DataFrame,
    boundary_change_year: int = BOUNDARY_CHANGE_YEAR,
) -> DataFrame:
    """Compute yearly counts and denial rates per new tract, with prior-year values.

    An old tract's counts are allocated to its new tracts by housing share. Counts with no valid
    crosswalk match are assigned to a null tract, which preserves each market's totals.
    """
    group_keys = [*TRACT_KEYS, "activity_year"]
    counts = materialize(
        purchases.dropna(subset=group_keys).groupBy(*group_keys).agg(*outcome_counts())
    )
    weights = materialize(_normalize_weights(crosswalk))
    uses_old_boundaries = F.col("activity_year") < boundary_change_year
    old_counts = counts.filter(uses_old_boundaries).withColumnRenamed(
        "census_tract", "old_tract"
    )
    weight = F.coalesce("weight", F.lit(1.0))
    yearly_metrics = materialize(
        tiled_join(old_counts, weights, ["old_tract"])
        .unionByName(
            old_counts.join(weights, "old_tract", "left_anti"), allowMissingColumns=True
        )
        .unionByName(counts.filter(~uses_old_boundaries), allowMissingColumns=True)
        .withColumns({name: F.col(name) * weight for name in OUTCOME_COUNT_COLUMNS})
        .groupBy(*group_keys)
        .agg(*sum_columns(*OUTCOME_COUNT_COLUMNS))
        .withColumn("denial_rate", ratio("denials", "applications"))
    )
    lag_columns = {
        "applications": "previous_applications",
        "denial_rate": "previous_denial_rate",
    }
    return with_previous_period(
        yearly_metrics, TRACT_KEYS, "activity_year", lag_columns
    )


def _normalize_weights(crosswalk: DataFrame) -> DataFrame:
    """Normalize each old tract's valid housing shares to sum to 1."""
    share = F.col("housing_share")
    valid_mappings = crosswalk.filter(
        F.col("new_tract").isNotNull() & (share > 0) & (share < math.inf)
    )
    totals = checkpoint_lookup(
        valid_mappings.groupBy("old_tract").agg(F.sum(share).alias("all_shares"))
    )
    return valid_mappings.join(totals, "old_tract").selectExpr(
        "old_tract", "new_tract as census_tract", "housing_share / all_shares as weight"
    )
