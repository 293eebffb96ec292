"""Unmet loan demand and underserved tracts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.functions import lending
from tractwise.functions.numbers import widen_integer, ratio, total
from tractwise.functions.text import extract_county_fips
from tractwise.operators.joins import checkpoint_lookup
from tractwise.operators.ordering import with_running_totals, with_range_blocks
from tractwise.plans.marts.denials import TRACT_KEYS
from tractwise.plans.marts.metros import join_metros
from tractwise.plans.marts.scoring import score_sort_order
from tractwise.sources.scratch import materialize


def unmet_demand(
    scores: DataFrame, purchases: DataFrame, metros: DataFrame
) -> DataFrame:
    """Return denied loan amounts by tract, with per-metro running totals, highest score first."""
    denied_amounts = (
        purchases.filter(lending.is_denied() & (F.col("loan_amount") > 0))
        .groupBy(*TRACT_KEYS)
        .agg(
            total("loan_amount").alias("denied_amount"),
            total("loan_amount", F.col("is_collateral_denial")).alias(
                "collateral_amount"
            ),
        )
    )
    tracts = scores.select(*TRACT_KEYS, "opportunity_score").join(
        denied_amounts, list(TRACT_KEYS), "left"
    )
    metro_tracts = join_metros(tracts.fillna(0.0), metros).withColumn(
        "tracts", F.lit(1)
    )
    range_blocks = with_range_blocks(metro_tracts, ["short_name"], score_sort_order())
    running_totals = with_running_totals(
        range_blocks, ["short_name"], score_sort_order(), ["tracts", "denied_amount"]
    )
    return running_totals.select(
        "short_name",
        F.col("tracts_through").alias("list_position"),
        *TRACT_KEYS,
        "denied_amount",
        "collateral_amount",
        F.col("denied_amount_through").alias("cumulative_amount"),
        ratio("denied_amount_through", "denied_amount_total").alias("cumulative_share"),
    )


def thinly_served_tracts(purchases: DataFrame, demographics: DataFrame) -> DataFrame:
    """Return populated tracts with less than half their county's originations per capita.

    Left joins from demographics to include tracts with too few applications to be in the marts.
    """
    loan_counts = purchases.groupBy("census_tract").agg(
        F.count("*").alias("applications"),
        F.count_if(lending.is_originated()).alias("originations"),
    )
    tract_demographics = demographics.select(
        "census_tract",
        extract_county_fips("census_tract").alias("county_code"),
        "total_population",
        "minority_pct",
    )
    tracts = materialize(
        tract_demographics.join(loan_counts, "census_tract", "left").fillna(
            0, ["applications", "originations"]
        )
    )
    counties = tracts.groupBy("county_code").agg(
        F.sum("originations").alias("county_loans"),
        F.sum(widen_integer("total_population")).alias("county_population"),
    )
    loans = F.col("originations")
    county_loans = F.col("county_loans")
    population = widen_integer("total_population")
    county_population = F.col("county_population")
    return (
        tracts.join(checkpoint_lookup(counties), "county_code")
        .filter(loans * 2 * county_population < county_loans * population)
        .select(
            *tracts.columns,
            (loans * 1000 / population.cast("double")).alias("loans_per_thousand"),
            (county_loans * 1000 / county_population.cast("double")).alias(
                "county_loans_per_thousand"
            ),
        )
    )
