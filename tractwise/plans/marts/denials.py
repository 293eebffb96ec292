"""The denial mart: application volume, denial rates and denial reasons per tract.

It is built in two steps. The counts are additive, so they can be stored and updated
incrementally; the rates and the minimum application threshold are applied last.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.functions import lending
from tractwise.functions.numbers import ratio, sum_columns

TRACT_KEYS = ("census_tract", "msa_md")
# Rates from fewer applications than this are mostly noise.
MIN_APPLICATIONS = 10

VOLUME_COLUMNS = ("total_applications", "total_denials", "total_originated")
RATE_COLUMNS = ("denial_rate", "collateral_denial_pct")
BREAKDOWN_COLUMNS = (
    "minority_denials",
    "white_denials",
    "minority_collateral_denials",
    "white_collateral_denials",
    "dti_denials",
    "credit_history_denials",
    "collateral_denials",
    "employment_denials",
    "insufficient_cash_denials",
)
COUNT_COLUMNS = VOLUME_COLUMNS + BREAKDOWN_COLUMNS


def count_outcomes(staged: DataFrame, keys: Sequence[str] = TRACT_KEYS) -> DataFrame:
    """Compute ``COUNT_COLUMNS`` per group in one aggregation. Null keys form their own groups."""
    is_denied = lending.is_denied()
    is_collateral_denial = F.col("is_collateral_denial")
    is_minority = lending.is_minority_applicant()
    conditions = {
        "total_denials": is_denied,
        "total_originated": lending.is_originated(),
    }
    for group, in_group in {"minority": is_minority, "white": ~is_minority}.items():
        conditions[f"{group}_denials"] = is_denied & in_group
        conditions[f"{group}_collateral_denials"] = is_collateral_denial & in_group
    for reason in lending.DENIAL_REASONS:
        conditions[reason.column] = is_denied & (
            F.col("denial_reason_1") == reason.code
        )
    counts = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    return staged.groupBy(*keys).agg(F.count("*").alias("total_applications"), *counts)


def merge_counts(counts: DataFrame) -> DataFrame:
    """Sum the counts per tract, dropping tracts whose counts net to zero."""
    merged = counts.groupBy(*TRACT_KEYS).agg(*sum_columns(*COUNT_COLUMNS))
    return merged.filter(F.col("total_applications") > 0)


def negate_counts(counts: DataFrame) -> DataFrame:
    """Negate the counts so that merging the result retracts the original rows."""
    return counts.withColumns({name: -F.col(name) for name in COUNT_COLUMNS})


def denial_rates(
    applications_col: str = "total_applications", denials_col: str = "total_denials"
) -> dict[str, Column]:
    """Return the ``RATE_COLUMNS``. The collateral share is a fraction, null without denials."""
    return {
        "denial_rate": ratio(denials_col, applications_col),
        "collateral_denial_pct": ratio("collateral_denials", denials_col),
    }


def build_mart_from_counts(
    counts: DataFrame, keys: Sequence[str] = TRACT_KEYS, minimum: int = MIN_APPLICATIONS
) -> DataFrame:
    """Filter to groups with at least ``minimum`` applications and add their denial rates."""
    return (
        counts.filter(F.col("total_applications") >= minimum)
        .withColumns(denial_rates())
        .select(*keys, *VOLUME_COLUMNS, *RATE_COLUMNS, *BREAKDOWN_COLUMNS)
    )


def tract_denials(
    staged: DataFrame, keys: Sequence[str] = TRACT_KEYS, minimum: int = MIN_APPLICATIONS
) -> DataFrame:
    """Build the denial mart. The default keys aggregate across all years."""
    return build_mart_from_counts(count_outcomes(staged, keys), keys, minimum)
