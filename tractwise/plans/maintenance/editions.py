"""Upserts, version history and score comparisons for new editions of the tract survey."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.functions.text import normalize_tract_id
from tractwise.operators import ordering
from tractwise.plans.marts.denials import TRACT_KEYS
from tractwise.plans.marts.scoring import (
    SCORE_DIGITS,
    prepare_score_metrics,
    with_score,
)
from tractwise.plans.marts.staging import stage_demographics
from tractwise.schemas import RAW_DEMOGRAPHICS, SURVEY_COLUMNS, SURVEY_VARIABLES
from tractwise.sources.responses import RECORD_ORDER_COLUMNS
from tractwise.sources.scratch import materialize
from tractwise.sources.warehouse import Warehouse

SURVEY_HISTORY_TABLE = "survey_history"
# Columns compared for change detection.
TRACKED_COLUMNS = ("name", *SURVEY_VARIABLES)

_TRACT_KEY = ["census_tract"]


def get_latest_tract_records(records: DataFrame) -> DataFrame:
    """Return the most recently fetched record for each tract."""
    return ordering.get_latest_records(records, _TRACT_KEY, RECORD_ORDER_COLUMNS)


def merge_edition(existing: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert the latest record for each tract into the existing tracts, without deleting any.

    ``change_type`` is 'inserted', 'updated', 'unchanged', or 'kept' if no new record matches.
    """

    def nest_columns(df: DataFrame, alias: str) -> DataFrame:
        return df.select("census_tract", F.struct(*SURVEY_COLUMNS).alias(alias))

    def tracked_fields(record: Column) -> Column:
        return F.struct(*[record[name] for name in TRACKED_COLUMNS])

    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(tracked_fields(old) == tracked_fields(new), "unchanged")
        .otherwise("updated")
    )
    return (
        nest_columns(
            existing.withColumn("census_tract", normalize_tract_id("census_tract")),
            "old",
        )
        .join(
            nest_columns(get_latest_tract_records(records), "new"),
            "census_tract",
            "full",
        )
        .select(F.coalesce(new, old).alias("merged"), change_type.alias("change_type"))
        .select("merged.*", "change_type")
    )


def upsert_edition(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Apply ``merge_edition`` to the stored raw tract table."""
    merged = merge_edition(warehouse.read(RAW_DEMOGRAPHICS), records)
    return warehouse.replace(RAW_DEMOGRAPHICS, merged)


def build_tract_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, collapsing consecutive unchanged records into one version."""
    time_columns = ["fetched_at"]
    snapshots = ordering.get_latest_records(
        records, _TRACT_KEY + time_columns, RECORD_ORDER_COLUMNS
    ).select(*_TRACT_KEY, *time_columns, F.struct(*TRACKED_COLUMNS).alias("figures"))
    blocked = ordering.with_range_blocks(snapshots, _TRACT_KEY, time_columns)
    version_starts = materialize(
        ordering.with_nearest_values(blocked, _TRACT_KEY, time_columns, "figures")
        .filter(~F.col("figures").eqNullSafe(F.col("figures_before")))
        .select(*blocked.columns, F.lit(1).alias("versions"))
    )
    intervals = materialize(
        ordering.with_nearest_values(
            version_starts, _TRACT_KEY, time_columns, "fetched_at"
        )
    )
    return ordering.with_running_totals(
        intervals, _TRACT_KEY, time_columns, ["versions"]
    ).select(
        "census_tract",
        F.col("versions_through").cast("int").alias("version_number"),
        "figures.*",
        F.col("fetched_at").alias("valid_from"),
        F.col("fetched_at_after").alias("valid_to"),
        F.col("fetched_at_after").isNull().alias("is_current"),
    )


def write_tract_history(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Overwrite the history table with ``build_tract_history`` of all records ever fetched."""
    return warehouse.replace(SURVEY_HISTORY_TABLE, build_tract_history(records))


def compute_score_changes(
    denials: DataFrame, old_survey: DataFrame, new_survey: DataFrame
) -> DataFrame:
    """Return each tract's score under two survey editions, and the change in thousandths.

    Ranks are relative, so a tract's score can change even if its own metrics do not.
    """
    old_tracts = stage_demographics(old_survey).withColumn("edition", F.lit("old"))
    new_tracts = stage_demographics(new_survey).withColumn("edition", F.lit("new"))
    metrics = prepare_score_metrics(
        denials, old_tracts.union(new_tracts), ["edition", *TRACT_KEYS]
    )
    scores = with_score(metrics, ["edition"])

    def edition_value(edition: str, column: str) -> Column:
        return F.max(F.when(F.col("edition") == edition, F.col(column)))

    old_score = F.col("old_score")
    new_score = F.col("new_score")
    change_type = (
        F.when(old_score.isNull(), "added")
        .when(new_score.isNull(), "removed")
        .when(old_score == new_score, "same")
        .otherwise("moved")
    )
    return (
        scores.groupBy(*TRACT_KEYS)
        .agg(
            edition_value("old", "opportunity_score").alias("old_score"),
            edition_value("new", "opportunity_score").alias("new_score"),
            edition_value("old", "minority_pct").alias("old_minority_pct"),
            edition_value("new", "minority_pct").alias("new_minority_pct"),
        )
        .withColumn(
            "change_points",
            F.rint((new_score - old_score) * 10**SCORE_DIGITS).cast("int"),
        )
        .withColumn("change_type", change_type)
    )
