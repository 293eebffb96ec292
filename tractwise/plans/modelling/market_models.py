"""Denial models fitted separately for each market."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.functions import lending
from tractwise.functions.statistics import log_gamma
from tractwise.operators.joins import join_lookup, checkpoint_lookup
from tractwise.operators.logistic import fit_logistic
from tractwise.operators.reshaping import repartition_for_fanout
from tractwise.plans.marts.denials import TRACT_KEYS
from tractwise.sources.scratch import materialize

# Loan-to-value ratios above this percentage are treated as filing errors.
MAX_LOAN_TO_VALUE = 200

# Prior strength is the market rate's weight in pseudo-applications, from 1 up to this value.
MAX_PRIOR_STRENGTH = 1000.0
# Multiplicative step between candidate strengths in the grid search.
PRIOR_STRENGTH_STEP = 1.015


def adjusted_collateral_odds(
    purchases: DataFrame, demographics: DataFrame
) -> DataFrame:
    """Fit a ridge logistic regression of collateral denial for each market.

    The predictors are tract minority share, applicant minority status, loan-to-value and income.
    A positive ``tract_minority_coef`` means that, controlling for the other predictors, the odds
    are higher in tracts with a larger minority share.
    """
    predictors = {
        "tract_minority_coef": F.col("minority_pct"),
        "applicant_minority_coef": lending.is_minority_applicant().cast("double"),
        "leverage_coef": F.col("loan_to_value_ratio") / 100,
        "income_coef": F.log("income") - math.log(100),
    }
    is_valid = (F.col("income") > 0) & F.col("loan_to_value_ratio").between(
        0, MAX_LOAN_TO_VALUE
    )
    minority_shares = demographics.select("census_tract", "minority_pct").dropna()
    train_df = join_lookup(
        purchases.filter(is_valid), minority_shares, ["census_tract"], ["lei", "income"]
    )
    train_df = materialize(
        train_df.withColumns(predictors).select(
            "msa_md", "is_collateral_denial", *predictors
        )
    )
    coefficient_names = ["intercept", *predictors]
    return fit_logistic(
        train_df, "msa_md", list(predictors), "is_collateral_denial"
    ).select(
        "msa_md",
        F.col("rows").alias("applications"),
        F.col("positives").alias("collateral_denials"),
        *[
            F.col("coefficients")[index].alias(name)
            for index, name in enumerate(coefficient_names)
        ],
    )


def shrunken_denial_rates(purchases: DataFrame) -> DataFrame:
    """Shrink each tract's denial rate toward its market rate, more so for low-volume tracts.

    The shrinkage is estimated per market (empirical Bayes): ``prior_strength`` is high where
    the variation between tracts is no greater than sampling noise.
    """
    valid_purchases = purchases.filter(F.col("census_tract").isNotNull())
    tracts = materialize(
        valid_purchases.groupBy(*TRACT_KEYS)
        .agg(*lending.outcome_counts())
        .drop("collateral_denials")
    )
    strength = F.col("prior_strength")
    market_rate = F.col("market_rate")
    shrunken_rate = (F.col("denials") + strength * market_rate) / (
        F.col("applications") + strength
    )
    return tracts.join(
        checkpoint_lookup(_estimate_market_priors(tracts)), "msa_md"
    ).select(
        *tracts.columns, market_rate, strength, shrunken_rate.alias("shrunken_rate")
    )


def _estimate_market_priors(tracts: DataFrame) -> DataFrame:
    """Return each market's rate and the prior strength maximizing its beta-binomial likelihood.

    The log likelihood has three terms per tract: denials, approvals and total applications.
    Each depends on a single small count, so terms with equal counts are aggregated, leaving
    few enough rows for an exhaustive grid search over strengths.
    """

    # Each term's shape parameter is strength * (base + slope * market_rate).
    def build_term(count: Column, base: int, slope: int, sign: int) -> Column:
        fields = {
            "outcomes": count,
            "base": F.lit(base),
            "slope": F.lit(slope),
            "sign": F.lit(sign),
        }
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    applications = F.col("applications")
    denials = F.col("denials")
    terms = F.array(
        build_term(denials, 0, 1, 1),
        build_term(applications - denials, 1, -1, 1),
        build_term(applications, 1, 0, -1),
    )
    weighted_terms = (
        tracts.select("msa_md", F.inline(terms))
        .groupBy("msa_md", "outcomes", "base", "slope")
        .agg(F.sum("sign").alias("weight"))
    )
    market_rates = tracts.groupBy("msa_md").agg(
        (F.sum(denials) / F.sum(applications)).alias("market_rate")
    )

    num_steps = math.ceil(math.log(MAX_PRIOR_STRENGTH, PRIOR_STRENGTH_STEP))
    strength = F.pow(MAX_PRIOR_STRENGTH, F.col("step") / num_steps)
    shape = F.col("shape")
    log_likelihood = F.sum(
        F.col("weight") * (log_gamma(shape + F.col("outcomes")) - log_gamma(shape))
    )
    is_degenerate = F.col("market_rate").isin(0.0, 1.0)
    best_strength = F.when(is_degenerate, MAX_PRIOR_STRENGTH).otherwise(
        F.max_by(strength, "likelihood")
    )
    return (
        repartition_for_fanout(
            weighted_terms.join(market_rates, "msa_md"), "msa_md", "outcomes"
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(num_steps))))
        .withColumn(
            "shape", strength * (F.col("base") + F.col("slope") * F.col("market_rate"))
        )
        .groupBy("msa_md", "market_rate", "step")
        .agg(F.struct(F.round(log_likelihood, 6), "step").alias("likelihood"))
        .groupBy("msa_md", "market_rate")
        .agg(best_strength.alias("prior_strength"))
    )
