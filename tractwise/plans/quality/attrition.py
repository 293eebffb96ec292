"""Reports on where applications are dropped between the raw table and the score."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tractwise.functions.lending import outcome_counts
from tractwise.functions.text import ID_WIDTHS, zero_pad
from tractwise.plans.marts import staging
from tractwise.plans.marts.denials import MIN_APPLICATIONS


def staging_funnel(
    raw: DataFrame,
    lookup: DataFrame,
    demographics: DataFrame,
    min_applications: int = MIN_APPLICATIONS,
) -> DataFrame:
    """Count applications by market and ``fate``: the first step that drops them, or 'scored'."""

    def is_false_or_null(condition):
        return ~F.coalesce(condition, F.lit(False))

    filter_reason = (
        F.when(~F.col("is_target_market"), "market_not_listed")
        .when(is_false_or_null(staging.is_decided()), "not_decided")
        .when(is_false_or_null(staging.is_purchase()), "not_purchase")
    )
    tract_if_staged = F.when(F.col("filtered_out").isNull(), F.col("census_tract"))
    counts = (
        staging.flag_target_markets(staging.cast_applications(raw), lookup)
        .withColumn("filtered_out", filter_reason)
        .groupBy("msa_md", "filtered_out", tract_if_staged.alias("census_tract"))
        .count()
    )
    scoring_status = (
        F.when(F.col("count") < min_applications, "below_minimum")
        .when(F.col("census_tract").isNull(), "no_tract")
        .when(F.col("total_population").isNull(), "no_demographics")
        .otherwise("scored")
    )
    market_total = F.sum("applications").over(Window.partitionBy("msa_md"))
    return (
        counts.join(demographics, "census_tract", "left")
        .groupBy("msa_md", F.coalesce("filtered_out", scoring_status).alias("fate"))
        .agg(F.sum("count").alias("applications"))
        .withColumn("market_share", F.col("applications") / market_total)
    )


def unmatched_tracts(purchases: DataFrame, survey: DataFrame) -> DataFrame:
    """Return the application tract IDs that match no populated tract, with the cause.

    An ID is 'repairable' if it matches a populated tract after trimming and zero-padding,
    'unpopulated' if it then matches an unpopulated tract, and 'unknown' otherwise.
    """
    tracts = staging.rename_demographic_columns(survey).select(
        F.col("census_tract").alias("cleaned"),
        F.coalesce(staging.is_populated(), F.lit(False)).alias("is_populated"),
    )
    is_populated = F.col("is_populated")
    is_exact_match = is_populated.eqNullSafe(True) & (
        F.col("cleaned") == F.col("census_tract")
    )
    cause = (
        F.when(is_populated, "repairable")
        .when(~is_populated, "unpopulated")
        .otherwise("unknown")
    )
    return (
        purchases.filter(F.col("census_tract").isNotNull())
        .groupBy("census_tract")
        .agg(*outcome_counts())
        .withColumn(
            "cleaned", zero_pad(F.trim("census_tract"), ID_WIDTHS["census_tract"])
        )
        .join(tracts, "cleaned", "left")
        .filter(~is_exact_match)
        .select(
            "census_tract",
            "applications",
            "denials",
            cause.alias("cause"),
            F.when(is_populated, F.col("cleaned")).alias("repaired_tract"),
        )
    )
