"""Sampling of collateral denials for manual review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.operators.sampling import stratified_sample

SAMPLE_SIZE = 20

_STRATA_COLUMNS = ("lei", "race_group")
_DETAIL_COLUMNS = ("activity_year", "census_tract", "msa_md", "loan_amount")


def sample_denials_for_review(
    purchases: DataFrame, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Draw a random sample of collateral denials, stratified by lender and race group.

    Each sampled row represents ``sample_weight`` denials.
    """
    denials = purchases.filter(F.col("is_collateral_denial") & F.col("lei").isNotNull())
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(size))
    return stratified_sample(
        denials.select(*_STRATA_COLUMNS, *_DETAIL_COLUMNS), _STRATA_COLUMNS, size, seed
    ).select(
        *_STRATA_COLUMNS,
        "draw_number",
        *_DETAIL_COLUMNS,
        "stratum_size",
        weight.alias("sample_weight")
    )
