"""Load the survey service's responses for the target states into the raw tract table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.errors import DataQualityError, IncompleteDeliveryError
from tractwise.functions.numbers import total
from tractwise.schemas import INPUT_SCHEMAS, RAW_DEMOGRAPHICS, SURVEY_COLUMNS
from tractwise.sources import responses as source
from tractwise.sources.csv_files import read_csv, write_csv
from tractwise.sources.scratch import materialize_with_metrics
from tractwise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

QUARANTINE = "demographic_quarantine"
# Large enough to list every two-digit state FIPS code.
_MAX_STATES_IN_MESSAGE = 100


def parse_target_state_responses(responses: DataFrame, states: DataFrame) -> DataFrame:
    """Parse the responses for the target states and add ``state_abbr``."""
    return source.parse_responses(
        source.join_state_abbr(responses, states, "request_state")
    )


def select_rows_to_load(responses: DataFrame, states: DataFrame) -> DataFrame:
    """Return the rows of each page's latest valid response, plus one row per invalid response."""
    return source.explode_response_records(
        source.get_latest_valid_and_invalid(
            parse_target_state_responses(responses, states)
        )
    )


def parse_tract_records(responses: DataFrame, states: DataFrame) -> DataFrame:
    """Return the records that a load would store, with the columns that order them by recency."""
    return source.accepted(select_rows_to_load(responses, states))


def parse_all_tract_records(responses: DataFrame, states: DataFrame) -> DataFrame:
    """Like ``parse_tract_records``, but include responses superseded by a later fetch."""
    return source.accepted(
        source.explode_response_records(parse_target_state_responses(responses, states))
    )


def load_demographics(
    warehouse: Warehouse,
    responses: DataFrame,
    states: DataFrame,
    strict: bool = False,
    allow_missing_states: bool = False,
) -> DataFrame:
    """Overwrite the raw tract table and its quarantine table, and return the raw table.

    Records are staged as CSV files, which are retained for non-Spark consumers; the path is stored
    in the table's notes. Unless ``allow_missing_states`` is set, a target state with no records is
    treated as a service outage and fails the load before any table changes. With ``strict``, so
    does any row that would be quarantined.
    """
    rows, metrics = materialize_with_metrics(
        select_rows_to_load(responses, states).withColumn(
            "cells", F.when(F.col("fault").isNotNull(), F.col("cells"))
        ),
        tracts=F.count("census_tract"),
        faults=F.count("fault"),
        answered=F.collect_set(
            F.when(F.col("census_tract").isNotNull(), F.col("request_state"))
        ),
    )
    missing_states = states.filter(
        ~F.col("state_fips").isin(list(metrics.pop("answered")))
    )
    if not allow_missing_states and (
        missing_rows := missing_states.orderBy("state_fips").take(
            _MAX_STATES_IN_MESSAGE
        )
    ):
        raise IncompleteDeliveryError(
            f"no records for the states {', '.join(row.state_fips for row in missing_rows)}"
        )
    if strict and metrics["faults"]:
        example = source.rejected(rows).first()
        raise DataQualityError(
            f"{example.reason} in {example.file_name}, of {metrics['faults']} faults"
        )
    warehouse.replace(QUARANTINE, source.rejected(rows))

    csv_path = warehouse.new_folder(f"{RAW_DEMOGRAPHICS}_csv")
    write_csv(source.accepted(rows), csv_path, SURVEY_COLUMNS)
    reloaded = read_csv(warehouse.spark, csv_path, INPUT_SCHEMAS["tract_survey"])
    table = warehouse.replace(
        RAW_DEMOGRAPHICS, reloaded, notes={"csv_folder": csv_path, **metrics}
    )
    log.info(
        "%d tracts written, %d rows quarantined", metrics["tracts"], metrics["faults"]
    )
    return table


def try_load_demographics(
    warehouse: Warehouse, responses: DataFrame, states: DataFrame
) -> DataFrame:
    """Attempt ``load_demographics`` and report incoming and stored counts per target state."""
    try:
        stored, is_accepted = load_demographics(warehouse, responses, states), True
    except IncompleteDeliveryError as exc:
        log.warning("the tract table stays as it is: %s", exc)
        stored, is_accepted = warehouse.read(RAW_DEMOGRAPHICS), False
    incoming_counts = (
        select_rows_to_load(responses, states)
        .groupBy(F.col("request_state").alias("state_fips"))
        .agg(
            F.count_if(~source.is_good()).alias("bad_responses"),
            F.count("census_tract").alias("offered_records"),
        )
    )
    stored_counts = stored.groupBy(F.col("state").alias("state_fips")).agg(
        F.count("*").alias("stored_rows"),
        total("b01003_001e").alias("stored_population"),
    )
    report = states.select("state_fips", F.lit(is_accepted).alias("accepted"))
    return (
        report.join(incoming_counts, "state_fips", "left")
        .join(stored_counts, "state_fips", "left")
        .fillna(0)
    )
