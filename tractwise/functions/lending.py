"""Mortgage disclosure codes, labels and derived classifications.

The expressions expect typed application rows, with ``action_taken`` already cast to an integer.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tractwise.functions import ColumnOrName, as_column


class DenialReason(NamedTuple):
    """A denial reason's disclosure code, mart count column and report label."""

    code: str
    column: str
    label: str


# Default filing years to fetch.
FILING_YEARS = (2022, 2023)

# Disclosure codes for outcome, loan purpose and denial reason.
ORIGINATED = 1
DENIED = 3
HOME_PURCHASE = "1"
COLLATERAL = "4"
DENIAL_REASONS = (
    DenialReason("1", "dti_denials", "Debt-to-Income"),
    DenialReason("2", "employment_denials", "Employment"),
    DenialReason("3", "credit_history_denials", "Credit History"),
    DenialReason("4", "collateral_denials", "Collateral"),
    DenialReason("5", "insufficient_cash_denials", "Insufficient Cash"),
)
# All denial reason codes; the marts count only the five above.
REASON_CODES = range(1, 10)
# Placeholders that a lender reports for a value or code that is exempt from disclosure.
EXEMPT = "Exempt"
EXEMPT_CODE = "1111"

# Labels for applicant groups and tract types.
WHITE_NON_HISPANIC = "White Non-Hispanic"
MINORITY = "Minority"
MINORITY_MAJORITY = "Minority-Majority"
WHITE_MAJORITY = "White-Majority"
MAJORITY_THRESHOLD = 0.5

OUTCOME_COUNT_COLUMNS = ("applications", "denials", "collateral_denials")


def is_originated() -> Column:
    """Check whether the loan was originated."""
    return F.col("action_taken") == ORIGINATED


def is_denied() -> Column:
    """Check whether the application was denied."""
    return F.col("action_taken") == DENIED


def is_collateral_denial() -> Column:
    """Check whether the application was denied primarily for collateral. Never null."""
    return F.coalesce(
        is_denied() & (F.col("denial_reason_1") == COLLATERAL), F.lit(False)
    )


def race_group() -> Column:
    """Classify applicants as White non-Hispanic or minority.

    Applicants with unreported race or ethnicity count as minority, which inflates that group;
    ``applicant_group`` classifies them separately.
    """
    return F.when(_is_white_non_hispanic(), WHITE_NON_HISPANIC).otherwise(MINORITY)


def is_minority_applicant() -> Column:
    """Check whether the staged ``race_group`` column is the minority group."""
    return F.col("race_group") == MINORITY


def applicant_group() -> Column:
    """Classify applicants by ethnicity, then race, into six groups including "Unreported"."""
    race = F.col("derived_race")
    ethnicity = F.col("derived_ethnicity")
    is_reported = (race != "Race Not Available") & (
        ethnicity != "Ethnicity Not Available"
    )
    return (
        F.when(ethnicity == "Hispanic or Latino", "Hispanic")
        .when(_is_white_non_hispanic(), WHITE_NON_HISPANIC)
        .when(race == "Black or African American", "Black")
        .when(race == "Asian", "Asian")
        .when(is_reported, "Other")
        .otherwise("Unreported")
    )


def is_minority_tract(
    share: ColumnOrName = "minority_pct", threshold: float = MAJORITY_THRESHOLD
) -> Column:
    """Check whether the tract's non-white share exceeds ``threshold``. Null for a null share."""
    return as_column(share) > threshold


def tract_type(
    share: ColumnOrName = "minority_pct", threshold: float = MAJORITY_THRESHOLD
) -> Column:
    """Label the tract as minority-majority or white-majority. Null for a null share."""
    is_minority = is_minority_tract(share, threshold)
    return F.when(is_minority, MINORITY_MAJORITY).when(~is_minority, WHITE_MAJORITY)


def outcome_counts() -> list[Column]:
    """Return the three ``OUTCOME_COUNT_COLUMNS`` aggregates over staged applications."""
    counts = F.count("*"), F.count_if(is_denied()), F.count_if("is_collateral_denial")
    return [count.alias(name) for count, name in zip(counts, OUTCOME_COUNT_COLUMNS)]


def _is_white_non_hispanic() -> Column:
    is_white = F.col("derived_race") == "White"
    return is_white & (F.col("derived_ethnicity") == "Not Hispanic or Latino")
