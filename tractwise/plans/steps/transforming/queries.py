"""Queries for each transformation step, run against a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.lending import DENIAL_REASONS
from tractwise.functions.text import normalize_tract_id
from tractwise.operators.ranking import with_rank_counts, percent_rank
from tractwise.plans.dataset import Dataset
from tractwise.plans.marts import denials, scoring, staging
from tractwise.plans.marts.denials import TRACT_KEYS
from tractwise.sources.scratch import materialize


def application_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged columns for all applications, before filtering."""
    typed = staging.cast_applications(Dataset(spark, data_dir).table("applications"))
    return typed.select(*staging.STAGED_APPLICATION_COLUMNS)


def strict_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each application's numeric columns and flag whether it would pass strict staging."""
    raw = Dataset(spark, data_dir).table("applications")
    typed = staging.cast_applications(
        raw.withColumn("passes", ~staging.has_malformed_number())
    )
    return typed.select(
        "activity_year", "msa_md", "action_taken", "loan_amount", "passes"
    )


def decided_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return applications that were originated or denied."""
    return application_columns(spark, data_dir).filter(staging.is_decided())


def purchase_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return home purchase applications."""
    return application_columns(spark, data_dir).filter(staging.is_purchase())


def target_market_semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return applications in the target markets."""
    typed = application_columns(spark, data_dir)
    return staging.filter_target_markets(typed, Dataset(spark, data_dir).lookup).select(
        *typed.columns
    )


def race_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applications by reported race, ethnicity and the resulting race group."""
    return _count_applications_by(
        spark, data_dir, "derived_race", "derived_ethnicity", "race_group"
    )


def collateral_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applications by outcome, primary denial reason and collateral denial flag."""
    return _count_applications_by(
        spark, data_dir, "action_taken", "denial_reason_1", "is_collateral_denial"
    )


def demographic_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged columns for all tracts, including unpopulated ones."""
    return staging.rename_demographic_columns(
        Dataset(spark, data_dir).table("tract_survey")
    )


def tract_id_pad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw tract ID with its zero-padded join key."""
    survey = Dataset(spark, data_dir).table("tract_survey")
    return survey.select(
        "census_tract", normalize_tract_id("census_tract").alias("padded_tract")
    )


def minority_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each survey tract's minority share and the two counts it is derived from."""
    survey = Dataset(spark, data_dir).table("tract_survey")
    share = staging.minority_share()
    return survey.select(
        "census_tract", "b02001_001e", "b02001_002e", share.alias("minority_pct")
    )


def tract_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applications, denials and originations per tract, with no volume threshold."""
    return _unfiltered_tract_denials(spark, data_dir, *denials.VOLUME_COLUMNS)


def tract_denial_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the denial rate per tract, with no volume threshold."""
    return _unfiltered_tract_denials(spark, data_dir, "denial_rate")


def tract_collateral_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the collateral share per tract (null if no denials), with no volume threshold."""
    return _unfiltered_tract_denials(spark, data_dir, "collateral_denial_pct")


def tract_denials_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count denials per tract by race group, with no volume threshold."""
    return _unfiltered_tract_denials(
        spark, data_dir, "minority_denials", "white_denials"
    )


def tract_collateral_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count collateral denials per tract by race group, with no volume threshold."""
    return _unfiltered_tract_denials(
        spark, data_dir, "minority_collateral_denials", "white_collateral_denials"
    )


def tract_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count denials per tract for each of the five reasons, with no volume threshold."""
    return _unfiltered_tract_denials(
        spark, data_dir, *[reason.column for reason in DENIAL_REASONS]
    )


def distinct_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct markets in the denial mart."""
    return Dataset(spark, data_dir).denials.select("msa_md").distinct()


def tract_demographics_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tract denials joined with demographics, the input to ranking."""
    return Dataset(spark, data_dir).profiled_denials


def denial_rate_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored tract's denial rate and its percent rank."""
    return _compute_percent_rank(spark, data_dir, "denial_rate_rank")


def collateral_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored tract's collateral share and its percent rank."""
    return _compute_percent_rank(spark, data_dir, "collateral_rank")


def volume_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored tract's application count, its percent rank and the log-scaled count."""
    ranked = _compute_percent_rank(spark, data_dir, "volume_rank")
    return ranked.withColumn("log_volume", F.log1p("total_applications"))


def minority_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored tract's minority share and its percent rank."""
    return _compute_percent_rank(spark, data_dir, "minority_rank")


def weighted_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tract's four ranks and its rounded weighted score."""
    scores = Dataset(spark, data_dir).scores
    return scores.select(*TRACT_KEYS, *scoring.RANK_COLUMNS, "opportunity_score")


def _count_applications_by(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    grouped = application_columns(spark, data_dir).groupBy(*columns)
    return grouped.agg(F.count("*").alias("applications"))


def _unfiltered_tract_denials(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    purchases = Dataset(spark, data_dir).purchases
    return denials.tract_denials(purchases, minimum=1).select(*TRACT_KEYS, *columns)


def _compute_percent_rank(
    spark: SparkSession, data_dir: str, rank_column: str
) -> DataFrame:
    metric = scoring.RANKED_METRICS[rank_column]
    tracts = materialize(
        Dataset(spark, data_dir).profiled_denials.select(*TRACT_KEYS, metric)
    )
    return with_rank_counts(tracts, [metric]).select(
        *tracts.columns, percent_rank(metric).alias(rank_column)
    )
