"""Consistency checks on well-formed filings: cross-field rules, cross-row conflicts and drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.functions import lending
from tractwise.functions.numbers import ratio, total
from tractwise.functions.text import ID_WIDTHS, extract_county_fips
from tractwise.operators.reshaping import value_counts
from tractwise.plans.marts.denials import MIN_APPLICATIONS, TRACT_KEYS
from tractwise.plans.marts.staging import cast_applications, cast_financial_columns
from tractwise.sources.scratch import materialize_with_metrics

# Published amounts are rounded, so the computed LTV may exceed the reported one by this many points.
LTV_TOLERANCE = 25
# Low-cardinality categorical columns that hold codes or labels.
CODED_COLUMNS = (
    "derived_ethnicity",
    "derived_race",
    "derived_sex",
    "action_taken",
    "loan_type",
    "loan_purpose",
    "occupancy_type",
    "debt_to_income_ratio",
    "applicant_age",
    "denial_reason_1",
)


def filing_contradictions(raw: DataFrame) -> DataFrame:
    """Count violations per lender and cross-field rule, omitting pairs with no violations."""
    rules = _contradiction_rules()
    violation_counts = [
        F.count_if(is_violated).alias(name) for name, is_violated in rules.items()
    ]
    return (
        cast_financial_columns(cast_applications(raw))
        .groupBy("lei")
        .agg(F.count("*").alias("applications"), *violation_counts)
        .unpivot(["lei", "applications"], list(rules), "rule_name", "violations")
        .filter(F.col("violations") > 0)
        .withColumn("violation_share", ratio("violations", "applications"))
    )


def tract_market_conflicts(
    purchases: DataFrame, min_applications: int = MIN_APPLICATIONS
) -> DataFrame:
    """Return the tracts filed under multiple markets, with the most frequent market for each.

    The marts group by both tract and market, so such a tract is ranked ``mart_rows`` times.
    """
    filing_count = F.col("count")
    return (
        purchases.filter(F.col("census_tract").isNotNull())
        .groupBy(*TRACT_KEYS)
        .count()
        .groupBy("census_tract")
        .agg(
            F.count("*").alias("markets"),
            F.min_by("msa_md", F.struct(-filing_count, "msa_md")).alias("main_market"),
            F.sum(filing_count).alias("applications"),
            (F.sum(filing_count) - F.max(filing_count)).alias("stray_applications"),
            F.count_if(filing_count >= min_applications).alias("mart_rows"),
        )
        .filter(F.col("markets") > 1)
    )


def delivery_drift(
    stored: DataFrame, incoming: DataFrame, columns: Sequence[str] = CODED_COLUMNS
) -> DataFrame:
    """Measure each column's distribution drift between a delivery and the stored table.

    ``distance`` is the total variation distance: the share of the delivery that would have to
    change for the distributions to match. It detects a changed code list or request filter, which
    row-level checks cannot.
    """
    is_new = F.col("is_new")
    combined = stored.select(*columns, F.lit(False).alias("is_new"))
    combined = combined.union(incoming.select(*columns, F.lit(True)))
    counts, cell_totals = materialize_with_metrics(
        value_counts(combined, ["is_new"], columns)
        .groupBy("column_name", "value")
        .agg(total("count", ~is_new).alias("old"), total("count", is_new).alias("new")),
        old=total("old"),
        new=total("new"),
    )
    old_share, new_share = (
        ratio(side, F.lit(cell_totals[side] / len(columns))) for side in ("old", "new")
    )
    return counts.groupBy("column_name").agg(
        F.count_if(F.col("old") == 0).alias("new_values"),
        F.count_if(F.col("new") == 0).alias("vanished_values"),
        (F.sum(F.abs(new_share - old_share)) / 2).alias("distance"),
    )


def _contradiction_rules() -> dict[str, Column]:
    reason = F.coalesce("denial_reason_1", F.lit(""))
    tract = F.col("census_tract")
    has_reason = reason.isin(*map(str, lending.REASON_CODES))
    is_exempt = reason == lending.EXEMPT_CODE
    is_full_length = F.length(tract) == ID_WIDTHS["census_tract"]
    computed_ltv = ratio("loan_amount", "property_value") * 100
    return {
        "denial_without_reason": lending.is_denied() & ~has_reason & ~is_exempt,
        "reason_for_a_loan": lending.is_originated() & has_reason,
        "rate_on_a_denial": lending.is_denied() & F.col("interest_rate").isNotNull(),
        "tract_outside_county": is_full_length
        & (extract_county_fips(tract) != F.col("county_code")),
        "leverage_understated": computed_ltv
        > F.col("loan_to_value_ratio") + LTV_TOLERANCE,
    }
