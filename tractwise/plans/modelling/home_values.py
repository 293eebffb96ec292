"""Ordinary least squares (OLS) home value models, fitted from means and covariances alone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.functions.lending import outcome_counts
from tractwise.functions.numbers import ratio, sum_columns
from tractwise.operators.joins import broadcast_if_small, checkpoint_lookup
from tractwise.plans.marts.denials import MIN_APPLICATIONS, TRACT_KEYS
from tractwise.sources.scratch import materialize

MIN_MODEL_TRACTS = 5
# Two predictors are treated as collinear if their squared correlation is this close to 1.
_COLLINEARITY_TOLERANCE = 1e-12


def tract_undervaluation(
    purchases: DataFrame, min_applications: int = MIN_APPLICATIONS
) -> DataFrame:
    """Compute each tract's ratio of actual property values to those predicted by buyer income.

    Log value is regressed on log income per market and year. A single aggregation produces both
    the coefficients and the tract means, from which each tract's mean residual is derived.
    """
    market_year_keys = ["msa_md", "activity_year"]
    has_positive_amounts = (F.col("income") > 0) & (F.col("property_value") > 0)
    is_valid = F.col("activity_year").isNotNull() & has_positive_amounts
    log_amounts = purchases.filter(is_valid).withColumns(
        {"x": F.log("income"), "y": F.log("property_value")}
    )
    slope = F.when(
        _has_variance("x"), ratio(F.covar_pop("x", "y"), F.var_pop("x"))
    ).otherwise(0.0)
    grouping_sets = [market_year_keys, [*market_year_keys, "census_tract"]]
    moments = materialize(
        log_amounts.groupingSets(grouping_sets, *grouping_sets[-1]).agg(
            (F.grouping("census_tract") == 1).alias("is_line"),
            *outcome_counts(),
            F.avg("x").alias("mean_x"),
            F.avg("y").alias("mean_y"),
            slope.alias("slope"),
        )
    )
    group_intercept = F.col("mean_y") - F.col("slope") * F.col("mean_x")
    models = moments.filter("is_line").select(
        *market_year_keys, "slope", group_intercept.alias("intercept")
    )
    residual_sum = F.sum((group_intercept - F.col("intercept")) * F.col("applications"))
    return (
        moments.filter(F.col("census_tract").isNotNull())
        .drop("slope")
        .join(broadcast_if_small(models), market_year_keys)
        .groupBy(*TRACT_KEYS)
        .agg(
            *sum_columns("applications", "collateral_denials"),
            F.exp(residual_sum / F.sum("applications")).alias("value_ratio"),
        )
        .filter(F.col("applications") >= min_applications)
    )


def home_value_imputation(demographics: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return each tract's median home value, imputing missing values with a per-state model.

    The model regresses log home value on log income and log population density.
    ``value_source`` is 'survey', 'model' or 'none'.
    """
    income, home_value, land_area = map(
        F.col, ("median_household_income", "median_home_value", "aland")
    )
    has_predictors = (income > 0) & (land_area > 0)
    areas = gazetteer.select(F.col("geoid").alias("census_tract"), land_area)
    tracts = demographics.join(areas, "census_tract", "left").withColumns(
        {
            "a": F.when(has_predictors, F.log(income)),
            "b": F.when(has_predictors, F.log(F.col("total_population") / land_area)),
            "y": F.when(home_value > 0, F.log(home_value)),
        }
    )
    models = checkpoint_lookup(
        _fit_ols_by_group(tracts.dropna(subset=["a", "y"]), "state_abbr")
    )
    fitted = (
        F.col("intercept")
        + F.col("a_slope") * F.col("a")
        + F.col("b_slope") * F.col("b")
    )
    source = (
        F.when(home_value > 0, "survey")
        .when(fitted.isNotNull(), "model")
        .otherwise("none")
    )
    return tracts.join(models, "state_abbr", "left").select(
        "census_tract",
        "state_abbr",
        F.when(home_value > 0, home_value).otherwise(F.exp(fitted)).alias("home_value"),
        source.alias("value_source"),
    )


def _fit_ols_by_group(df: DataFrame, group_key: str) -> DataFrame:
    """Regress ``y`` on ``a`` and ``b`` for each group with enough rows and a unique solution."""
    var_a = F.var_pop("a")
    var_b = F.var_pop("b")
    cov_ab = F.covar_pop("a", "b")
    cov_ay = F.covar_pop("a", "y")
    cov_by = F.covar_pop("b", "y")
    determinant = var_a * var_b - cov_ab * cov_ab
    a_slope = ratio(var_b * cov_ay - cov_ab * cov_by, determinant)
    b_slope = ratio(var_a * cov_by - cov_ab * cov_ay, determinant)
    is_full_rank = (
        _has_variance("a")
        & _has_variance("b")
        & (determinant > var_a * var_b * _COLLINEARITY_TOLERANCE)
    )
    models = df.groupBy(group_key).agg(
        (is_full_rank & (F.count("*") >= MIN_MODEL_TRACTS)).alias("is_sound"),
        (F.avg("y") - a_slope * F.avg("a") - b_slope * F.avg("b")).alias("intercept"),
        a_slope.alias("a_slope"),
        b_slope.alias("b_slope"),
    )
    return models.filter("is_sound")


def _has_variance(column: str) -> Column:
    """Return an aggregate expression that is true if the column is not constant.

    Compares min and max because floating-point error can give a constant column a tiny variance.
    """
    return F.min(column) < F.max(column)
