"""Denial disparities by applicant race, from unadjusted rates to matched comparisons."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractwise.functions import lending
from tractwise.functions.lending import REASON_CODES
from tractwise.functions.numbers import ratio, sum_columns, total
from tractwise.operators.ordering import with_nearest_values, with_range_blocks
from tractwise.plans.marts.metros import join_metros

# Incomes are in thousands of dollars a year.
INCOME_BAND_WIDTH = 50
MAX_INCOME_DIFFERENCE = 10
# Loan-to-value ratios are percentages.
LTV_BAND_WIDTH = 10

REASON_COLUMNS = (
    "denial_reason_1",
    "denial_reason_2",
    "denial_reason_3",
    "denial_reason_4",
)


def racial_denial_disparity(purchases: DataFrame, metros: DataFrame) -> DataFrame:
    """Compute denial rates by metro and applicant group, and their ratio to the white rate."""
    by_market = purchases.groupBy(
        "msa_md", lending.applicant_group().alias("applicant_group")
    )
    is_baseline = F.col("applicant_group") == lending.WHITE_NON_HISPANIC
    denial_rate = ratio("denials", "applications")
    baseline_rate = F.max(F.when(is_baseline, denial_rate)).over(
        Window.partitionBy("short_name")
    )
    return (
        join_metros(by_market.agg(*lending.outcome_counts()), metros)
        .groupBy("short_name", "applicant_group")
        .agg(*sum_columns(*lending.OUTCOME_COUNT_COLUMNS))
        .select(
            "short_name",
            "applicant_group",
            "applications",
            "denials",
            denial_rate.alias("denial_rate"),
            "collateral_denials",
            ratio(denial_rate, baseline_rate).alias("rate_ratio"),
        )
    )


def stratified_denial_odds(purchases: DataFrame) -> DataFrame:
    """Compute each lender's denial odds ratio for minority versus white applicants.

    The crude ratio pools all of a lender's applicants. The adjusted (Mantel-Haenszel) ratio is
    stratified by market, loan type, debt-to-income ratio and income band.
    """
    income_band = _band("income", INCOME_BAND_WIDTH)
    strata = (
        purchases.filter(F.col("lei").isNotNull())
        .groupBy("lei", "msa_md", "loan_type", "debt_to_income_ratio", income_band)
        .agg(*_contingency_counts())
    )
    minority = F.col("minority")
    white = F.col("white")
    minority_denied = F.col("minority_denied").cast("double")
    white_denied = F.col("white_denied").cast("double")
    minority_approved = minority - minority_denied
    white_approved = white - white_denied
    stratum_size = minority + white
    return strata.groupBy("lei").agg(
        F.sum(stratum_size).alias("applications"),
        F.count_if((minority > 0) & (white > 0)).alias("shared_strata"),
        ratio(
            F.sum(minority_denied) * F.sum(white_approved),
            F.sum(minority_approved) * F.sum(white_denied),
        ).alias("crude_odds_ratio"),
        ratio(
            F.sum(minority_denied * white_approved / stratum_size),
            F.sum(minority_approved * white_denied / stratum_size),
        ).alias("adjusted_odds_ratio"),
    )


def denial_gap_decomposition(purchases: DataFrame, metros: DataFrame) -> DataFrame:
    """Decompose each metro's denial rate gap into explained and unexplained components.

    The gap is split at ``expected_denial_rate``: the minority rate if each applicant were denied
    as often as white applicants with the same market, loan type, debt-to-income ratio, income band
    and loan-to-value band (Kitagawa, 1955). Strata missing either group are excluded from all rates.
    """
    bands = _band("income", INCOME_BAND_WIDTH), _band(
        "loan_to_value_ratio", LTV_BAND_WIDTH
    )
    strata = purchases.groupBy("msa_md", "loan_type", "debt_to_income_ratio", *bands)
    has_both_groups = (F.col("minority") > 0) & (F.col("white") > 0)
    compared_count = total("minority", has_both_groups)
    actual_rate = ratio(total("minority_denied", has_both_groups), compared_count)
    expected_rate = ratio(
        F.sum(F.col("minority") * ratio("white_denied", "white")), compared_count
    )
    baseline_rate = ratio(
        total("white_denied", has_both_groups), total("white", has_both_groups)
    )
    return (
        join_metros(strata.agg(*_contingency_counts()), metros)
        .groupBy("short_name")
        .agg(
            F.sum("minority").alias("minority_applications"),
            compared_count.alias("compared_applications"),
            actual_rate.alias("minority_denial_rate"),
            expected_rate.alias("expected_denial_rate"),
            baseline_rate.alias("white_denial_rate"),
            (expected_rate - baseline_rate).alias("explained_gap"),
            (actual_rate - expected_rate).alias("unexplained_gap"),
        )
    )


def matched_applicant_gap(
    purchases: DataFrame, max_difference: float = MAX_INCOME_DIFFERENCE
) -> DataFrame:
    """Compute each lender's denial rates for minority applicants and matched white controls.

    Controls match exactly on lender, market, year and loan type and have the nearest income,
    including ties. Instead of joining individual applicants, this aggregates by income and looks up
    the nearest income with white applicants in each direction.
    """
    match_keys = ["lei", "msa_md", "activity_year", "loan_type"]
    income_counts = (
        purchases.filter(F.col("income") > 0)
        .dropna(subset=["lei", "activity_year", "loan_type"])
        .groupBy(*match_keys, "income")
        .agg(*_contingency_counts())
        .withColumn(
            "control",
            F.when(F.col("white") > 0, F.struct("income", "white", "white_denied")),
        )
        .drop("white", "white_denied")
    )
    with_controls = with_nearest_values(
        with_range_blocks(income_counts, match_keys, ["income"]),
        match_keys,
        ["income"],
        "control",
    )

    controls = [F.col(name) for name in ("control", "control_before", "control_after")]
    income_gaps = [F.abs(control.income - F.col("income")) for control in controls]

    def sum_nearest(field: str) -> Column:
        counts = [
            F.when(gap == F.col("gap"), c[field]).otherwise(0)
            for c, gap in zip(controls, income_gaps)
        ]
        return sum(counts)

    is_matched = F.col("gap") <= max_difference
    matched_count = total("minority", is_matched)
    expected_denials = F.col("minority") * ratio(
        sum_nearest("white_denied"), sum_nearest("white")
    )
    return (
        with_controls.filter(F.col("minority") > 0)
        .withColumn("gap", F.least(*income_gaps))
        .groupBy("lei")
        .agg(
            F.sum("minority").alias("minority_applications"),
            matched_count.alias("matched_applications"),
            ratio(total("minority_denied", is_matched), matched_count).alias(
                "minority_denial_rate"
            ),
            ratio(total(expected_denials, is_matched), matched_count).alias(
                "control_denial_rate"
            ),
        )
    )


def cited_reason_pairs(purchases: DataFrame) -> DataFrame:
    """Count denials per race group citing each reason or reason pair in the four reason columns.

    ``lift`` is above 1 when two reasons co-occur more often than expected under independence.
    """
    # Encode reasons as a bitmask, so denials aggregate to at most 512 patterns before pairing.
    reason_mask = F.lit(0)
    for name in REASON_COLUMNS:
        is_valid_reason = F.col(name).isin([str(code) for code in REASON_CODES])
        bit = F.call_function("shiftleft", F.lit(1), F.col(name).try_cast("int"))
        reason_mask = reason_mask.bitwiseOR(F.when(is_valid_reason, bit).otherwise(0))
    denials = purchases.filter(lending.is_denied())
    mask_counts = denials.groupBy("race_group", reason_mask.alias("cited")).count()

    cites_a, cites_b = (
        F.bit_get("cited", name) == 1 for name in ("reason_a", "reason_b")
    )

    def share(condition: Column) -> Column:
        return total("count", condition) / F.sum("count")

    lift = ratio(share(cites_a & cites_b), share(cites_a) * share(cites_b))
    return (
        mask_counts.withColumn("reason_a", F.explode(F.lit(list(REASON_CODES))))
        .withColumn(
            "reason_b", F.explode(F.sequence("reason_a", F.lit(REASON_CODES[-1])))
        )
        .groupBy("race_group", "reason_a", "reason_b")
        .agg(
            total("count", cites_a & cites_b).alias("denials"),
            share(cites_a & cites_b).alias("denial_share"),
            F.when(F.col("reason_a") != F.col("reason_b"), lift).alias("lift"),
        )
        .filter(F.col("denials") > 0)
    )


def _band(column: str, width: float) -> Column:
    """Return the value's band index as a double, because ``floor`` would clamp huge values."""
    scaled = F.col(column) / width
    return (F.rint(scaled) - (F.rint(scaled) > scaled).cast("double")).alias(
        f"{column}_band"
    )


def _contingency_counts() -> list[Column]:
    """Return aggregate expressions that count applicants and denials for each race group."""
    is_minority = lending.is_minority_applicant()
    is_denied = lending.is_denied()
    return [
        F.count_if(is_minority).alias("minority"),
        F.count_if(is_minority & is_denied).alias("minority_denied"),
        F.count_if(~is_minority).alias("white"),
        F.count_if(~is_minority & is_denied).alias("white_denied"),
    ]
