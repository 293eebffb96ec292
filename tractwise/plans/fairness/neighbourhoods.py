"""Fair-lending comparisons by the demographics of the property's census tract.

Applications are aggregated per tract before the join with demographics, so a high-volume tract
contributes only a few rows and does not skew the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.functions import lending
from tractwise.functions.numbers import (
    widen_integer,
    ratio,
    sum_columns,
    total,
    integer_divide,
)
from tractwise.operators.joins import checkpoint_lookup
from tractwise.operators.ranking import with_cumulative_counts, exact_quantiles
from tractwise.plans.marts.denials import TRACT_KEYS
from tractwise.plans.marts.metros import join_metros
from tractwise.plans.marts.staging import join_minority_share
from tractwise.sources.scratch import materialize

# Exclusive upper bound of each income band, as a percentage of the metro's median income.
INCOME_BANDS = {"low": 50, "moderate": 80, "middle": 120}
TOP_INCOME_BAND = "upper"
# Minimum spread over the benchmark rate, in percentage points, for a higher-priced loan.
HIGHER_PRICED_SPREAD = 1.5

RESIDENT_GROUPS = ("white_alone", "black_alone", "hispanic_latino")

_MART_COUNT_COLUMNS = ("total_applications", "total_denials", "collateral_denials")


def collateral_gap_test(
    purchases: DataFrame, demographics: DataFrame, metros: DataFrame
) -> DataFrame:
    """Compare collateral denial shares between tract types with a two-proportion z-test per metro."""
    denials = purchases.filter(lending.is_denied())
    by_tract = denials.groupBy(*TRACT_KEYS).agg(*lending.outcome_counts())
    is_minority = lending.is_minority_tract()
    n1 = total("denials", is_minority)
    n2 = total("denials", ~is_minority)
    p1 = ratio(total("collateral_denials", is_minority), n1)
    p2 = ratio(total("collateral_denials", ~is_minority), n2)
    pooled = F.sum("collateral_denials") / F.sum("denials")
    variance = pooled * (1 - pooled) * (ratio(F.lit(1), n1) + ratio(F.lit(1), n2))
    return (
        join_metros(join_minority_share(by_tract, demographics), metros)
        .groupBy("short_name")
        .agg(
            n1.alias("minority_tract_denials"),
            n2.alias("white_tract_denials"),
            p1.alias("minority_tract_share"),
            p2.alias("white_tract_share"),
            ratio(p1 - p2, F.sqrt(variance)).alias("z_score"),
        )
    )


def minority_decile_gradient(
    denials: DataFrame, demographics: DataFrame, metros: DataFrame
) -> DataFrame:
    """Compute denial metrics per metro and decile of tract minority share.

    Decile 1 has the lowest minority share. Tied tracts fall in the same decile.
    """
    by_minority_pct = materialize(
        join_metros(join_minority_share(denials, demographics), metros)
        .groupBy("short_name", "minority_pct")
        .agg(F.count("*").alias("tracts"), *sum_columns(*_MART_COUNT_COLUMNS))
    )
    preceding_tracts = F.col("tracts_through") - F.col("tracts")
    decile = integer_divide(preceding_tracts * 10, F.col("tracts_total")) + 1
    return (
        with_cumulative_counts(
            by_minority_pct, ["short_name"], "minority_pct", "tracts"
        )
        .groupBy("short_name", decile.cast("int").alias("decile"))
        .agg(
            F.sum("tracts").alias("tract_count"),
            F.min("minority_pct").alias("min_minority_pct"),
            F.max("minority_pct").alias("max_minority_pct"),
            *_pooled_metrics(),
        )
    )


def tract_income_bands(
    denials: DataFrame, demographics: DataFrame, metros: DataFrame
) -> DataFrame:
    """Compute denial metrics by metro, income band and tract type.

    Bands are relative to the metro's income, the population-weighted median of its tract incomes.
    """
    income_col = "median_household_income"
    enriched = join_minority_share(
        denials, demographics, income_col, "total_population"
    )
    tracts = materialize(
        join_metros(enriched.filter(F.col(income_col) > 0), metros).select(
            "short_name",
            income_col,
            "total_population",
            "minority_pct",
            *_MART_COUNT_COLUMNS,
        )
    )
    population_by_income = tracts.groupBy("short_name", income_col).agg(
        F.sum(widen_integer("total_population")).alias("people")
    )
    metro_incomes = checkpoint_lookup(
        with_cumulative_counts(
            population_by_income, ["short_name"], income_col, "people"
        )
        .filter(F.col("people_through") * 2 >= F.col("people_total"))
        .groupBy("short_name")
        .agg(F.min(income_col).alias("metro_income"))
    )
    bands = [
        F.when(
            widen_integer(income_col) * 100 < widen_integer("metro_income") * percent,
            name,
        )
        for name, percent in INCOME_BANDS.items()
    ]
    return (
        tracts.join(metro_incomes, "short_name")
        .groupBy(
            "short_name",
            F.coalesce(*bands, F.lit(TOP_INCOME_BAND)).alias("income_band"),
            lending.tract_type().alias("tract_type"),
            "metro_income",
        )
        .agg(F.count("*").alias("tract_count"), *_pooled_metrics())
    )


def appraisal_value_gap(
    purchases: DataFrame, demographics: DataFrame, metros: DataFrame
) -> DataFrame:
    """Compute exact quartiles of the ratio of property value to the tract's median home value.

    Results are grouped by metro, tract type and outcome.
    """
    outcome = (
        F.when(lending.is_originated(), "originated")
        .when(F.col("is_collateral_denial"), "collateral_denial")
        .otherwise("other_denial")
    )
    with_value = purchases.filter(F.col("property_value") > 0)
    value_counts = with_value.groupBy(
        *TRACT_KEYS, outcome.alias("outcome"), "property_value"
    ).count()
    benchmarks = demographics.filter(F.col("median_home_value") > 0)
    group_keys = ["short_name", "tract_type", "outcome"]
    ratios = materialize(
        join_metros(
            join_minority_share(value_counts, benchmarks, "median_home_value"), metros
        )
        .withColumn("tract_type", lending.tract_type())
        .groupBy(
            *group_keys, ratio("property_value", "median_home_value").alias("ratio")
        )
        .agg(*sum_columns("count"))
    )
    return (
        with_cumulative_counts(ratios, group_keys, "ratio", "count")
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("applications"),
            *exact_quantiles(
                "ratio",
                "count",
                {"ratio_p25": 0.25, "ratio_p50": 0.5, "ratio_p75": 0.75},
            ),
            (total("count", F.col("ratio") < 1) / F.sum("count")).alias(
                "below_median_share"
            ),
        )
    )


def loan_pricing_gap(purchases: DataFrame, demographics: DataFrame) -> DataFrame:
    """Summarize interest, closing costs and higher-priced loans by market, year and tract type."""
    rate, costs, spread = map(
        F.col, ("interest_rate", "total_loan_costs", "rate_spread")
    )
    amount = F.when(F.col("loan_amount") > 0, F.col("loan_amount"))
    partial_aggregates = {
        "loans": F.count("*"),
        "exempt_loans": F.count_if("is_rate_exempt"),
        "interest": F.sum(rate * amount),
        "amount_with_rate": total(amount, rate.isNotNull()),
        "costs": total(costs, amount.isNotNull()),
        "amount_with_costs": total(amount, costs.isNotNull()),
        "higher_priced": F.count_if(spread >= HIGHER_PRICED_SPREAD),
        "loans_with_spread": F.count(spread),
    }
    by_tract = (
        purchases.filter(lending.is_originated())
        .groupBy(*TRACT_KEYS, "activity_year")
        .agg(*[aggregate.alias(name) for name, aggregate in partial_aggregates.items()])
    )
    return (
        join_minority_share(by_tract, demographics)
        .groupBy("msa_md", "activity_year", lending.tract_type().alias("tract_type"))
        .agg(
            *sum_columns("loans", "exempt_loans"),
            _pooled_ratio("interest", "amount_with_rate").alias(
                "weighted_interest_rate"
            ),
            _pooled_ratio("costs", "amount_with_costs").alias("cost_share"),
            _pooled_ratio("higher_priced", "loans_with_spread").alias(
                "higher_priced_share"
            ),
        )
    )


def metro_segregation(
    purchases: DataFrame, demographics: DataFrame, metros: DataFrame
) -> DataFrame:
    """Compute segregation indices and tract denial rates per metro and resident group.

    ``dissimilarity`` is the share of the group that would have to move to match the distribution
    of all other residents. ``isolation`` (the group's share of a tract) and
    ``home_tract_denial_rate`` are averages over tracts, weighted by group population. A tract is
    included for a group if it has an application and the group's count is between zero and the
    tract's population.
    """
    members = F.col("members").cast("double")
    population = F.col("total_population").cast("double")
    group_keys = ["short_name", "resident_group"]
    id_columns = ["short_name", "total_population", "denial_rate"]
    tracts = materialize(
        join_metros(
            purchases.groupBy(*TRACT_KEYS).agg(*lending.outcome_counts()), metros
        )
        .groupBy("short_name", "census_tract")
        .agg(_pooled_ratio("denials", "applications").alias("denial_rate"))
        .join(demographics, "census_tract")
        .unpivot(id_columns, list(RESIDENT_GROUPS), "resident_group", "members")
        .filter(members.between(0, population))
    )
    totals = tracts.groupBy(*group_keys).agg(
        F.sum(members).alias("all_members"),
        F.sum(population - members).alias("all_others"),
    )
    abs_share_diff = F.abs(
        ratio(members, "all_members") - ratio(population - members, "all_others")
    )

    def member_weighted_mean(metric: Column) -> Column:
        return ratio(F.sum(members * metric), F.sum(members))

    return (
        tracts.join(checkpoint_lookup(totals), group_keys)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("tract_count"),
            (F.sum(members) / F.sum(population)).alias("resident_share"),
            (F.sum(abs_share_diff) / 2).alias("dissimilarity"),
            member_weighted_mean(members / population).alias("isolation"),
            member_weighted_mean(F.col("denial_rate")).alias("home_tract_denial_rate"),
        )
    )


def _pooled_ratio(numerator: str, denominator: str) -> Column:
    return ratio(F.sum(numerator), F.sum(denominator))


def _pooled_metrics() -> list[Column]:
    """Return mart aggregates: total applications and pooled denial and collateral denial rates."""
    return [
        F.sum("total_applications").alias("applications"),
        _pooled_ratio("total_denials", "total_applications").alias("denial_rate"),
        _pooled_ratio("collateral_denials", "total_denials").alias(
            "collateral_denial_pct"
        ),
    ]
