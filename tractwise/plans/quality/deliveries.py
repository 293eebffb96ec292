"""Pre-load checks on landed application files and survey responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.errors import DataQualityError
from tractwise.functions.lending import FILING_YEARS
from tractwise.functions.numbers import parse_integer
from tractwise.functions.text import fingerprint, null_if_marker
from tractwise.operators.ordering import (
    flag_latest_records,
    with_nearest_values,
    with_range_blocks,
)
from tractwise.sources import extracts, responses
from tractwise.sources.scratch import materialize


def extract_audit(landings: DataFrame, strict: bool = False) -> DataFrame:
    """Report each landing's header check, valid and ragged line counts, and load status.

    With ``strict``, raise ``DataQualityError`` if a file has no landing with a valid header.
    """
    flagged = landings.withColumns(
        {"header_ok": extracts.has_header(), "looks_cut": extracts.looks_cut()}
    )
    audit = materialize(
        extracts.explode_landing_lines(flagged)
        .groupBy("extract_id", "file_name", "landed_at", "header_ok", "looks_cut")
        .agg(
            F.count_if(extracts.is_valid_record()).alias("record_count"),
            F.count_if(F.col("fault") == extracts.RAGGED_LINE).alias("ragged_lines"),
        )
    )
    if strict:
        files = audit.groupBy("file_name").agg(F.max("header_ok").alias("ever_good"))
        invalid_file = files.filter("NOT ever_good").first()
        if invalid_file:
            raise DataQualityError(f"{invalid_file.file_name} has no good landing")
    with_load_flag = flag_latest_records(
        audit,
        ["file_name"],
        extracts.LANDING_ORDER_COLUMNS,
        F.col("header_ok"),
        "is_loaded",
    )
    return with_load_flag.select(
        "extract_id",
        "file_name",
        "header_ok",
        "record_count",
        "ragged_lines",
        "looks_cut",
        "is_loaded",
    )


def extract_schema_drift(landings: DataFrame) -> DataFrame:
    """Report the loaded file count, position range and non-null count per year and column name.

    Files with no records are excluded, so a notice that passes the header check adds no columns.
    """
    records = extracts.get_valid_record_lines(extracts.get_latest_valid(landings))
    cells = records.select(
        "request_year", "extract_id", "header", F.posexplode("cells")
    )
    file_columns = (
        cells.groupBy(
            "request_year",
            "extract_id",
            "pos",
            F.get("header", "pos").alias("column_name"),
        )
        .agg(F.count(null_if_marker("col")).alias("filled"))
        .groupBy("request_year", "extract_id", "column_name")
        .agg(
            (F.min("pos") + 1).alias("position"),
            F.min_by("filled", "pos").alias("filled"),
        )
    )
    column_stats = materialize(
        file_columns.groupBy("request_year", "column_name").agg(
            F.count("*").alias("files_with"),
            F.count_if(F.col("position") == 1).alias("files_led"),
            F.min("position").alias("min_position"),
            F.max("position").alias("max_position"),
            F.sum("filled").alias("filled_cells"),
        )
    )
    # Each file has exactly one first column, so summing files_led gives the total file count.
    files_per_year = column_stats.groupBy("request_year").agg(
        F.sum("files_led").alias("files")
    )
    all_years = files_per_year.agg(
        F.collect_list(F.struct("request_year", "files"))
    ).scalar()
    expected = (
        column_stats.select("column_name").distinct().withColumn("years", all_years)
    )
    return (
        expected.select("column_name", F.inline("years"))
        .join(column_stats, ["request_year", "column_name"], "left")
        .fillna(0, ["files_with", "filled_cells"])
        .select(
            "request_year",
            "column_name",
            "files_with",
            (F.col("files") - F.col("files_with")).alias("files_without"),
            "min_position",
            "max_position",
            "filled_cells",
        )
    )


def delivery_gaps(
    landings: DataFrame, lookup: DataFrame, years: Sequence[int] = FILING_YEARS
) -> DataFrame:
    """Classify each expected year and market's delivery as 'complete', 'incomplete' or 'absent'."""
    request_keys = ["request_year", "msa_md"]
    order_if_valid = F.when(F.col("is_good"), F.struct(*extracts.LANDING_ORDER_COLUMNS))
    flagged = landings.withColumns(
        {
            "msa_md": parse_integer("request_market"),
            "is_good": extracts.has_header(),
            "is_cut": extracts.looks_cut(),
        }
    )
    received = (
        flagged.filter(F.col("request_year").isin(*years))
        .groupBy(*request_keys, "file_name")
        .agg(F.max_by("is_cut", order_if_valid).alias("newest_good_is_cut"))
        .groupBy(*request_keys)
        .agg(
            F.count("*").alias("files_seen"),
            F.count("newest_good_is_cut").alias("files_good"),
            F.count_if("newest_good_is_cut").alias("files_cut"),
        )
    )
    expected = lookup.select(
        F.explode(F.lit(list(years))).alias("request_year"), "msa_md"
    ).distinct()
    is_complete = (F.col("files_good") == F.col("files_seen")) & (
        F.col("files_cut") == 0
    )
    status = F.when(F.col("files_good") == 0, "absent").when(is_complete, "complete")
    report = expected.join(received, request_keys, "left").fillna(0)
    return report.withColumn("delivery_status", status.otherwise("incomplete"))


def extract_restatements(landings: DataFrame) -> DataFrame:
    """Count the unchanged, added and removed records between a file's consecutive valid landings.

    Only files with multiple valid landings are parsed, and each landing is parsed once.
    """
    order_columns = extracts.LANDING_ORDER_COLUMNS
    valid_landings = materialize(
        landings.filter(extracts.has_header()).select("file_name", *order_columns)
    )
    with_adjacent_ids = with_nearest_values(
        with_range_blocks(valid_landings, ["file_name"], order_columns),
        ["file_name"],
        order_columns,
        "extract_id",
    )
    versions = materialize(
        with_adjacent_ids.filter(
            F.coalesce("extract_id_before", "extract_id_after").isNotNull()
        )
    )

    # Each landing is the new side of its own diff and the old side of the next landing's diff.
    current_id = F.when(F.col("extract_id_before").isNotNull(), F.col("extract_id"))
    comparisons = versions.select(
        "extract_id", F.array(current_id, "extract_id_after").alias("comparisons")
    )
    record_counts = (
        extracts.get_valid_record_lines(landings.join(comparisons, "extract_id"))
        .select("comparisons", fingerprint(extracts.record_values()).alias("record"))
        .select("record", F.posexplode("comparisons").alias("side", "extract_id"))
        .filter(F.col("extract_id").isNotNull())
        .groupBy("extract_id", "record")
        .agg(
            F.count_if(F.col("side") == 0).alias("now"),
            F.count_if(F.col("side") == 1).alias("before"),
        )
    )
    unchanged_count = F.least("now", "before")
    changes = record_counts.groupBy("extract_id").agg(
        F.sum(unchanged_count).alias("kept_records"),
        F.sum(F.col("now") - unchanged_count).alias("added_records"),
        F.sum(F.col("before") - unchanged_count).alias("removed_records"),
    )
    redeliveries = versions.filter(F.col("extract_id_before").isNotNull()).select(
        "extract_id",
        "file_name",
        F.col("extract_id_before").alias("previous_extract_id"),
    )
    return redeliveries.join(changes, "extract_id", "left").fillna(0)


def survey_response_audit(raw_responses: DataFrame, states: DataFrame) -> DataFrame:
    """Report each response's validation result, ragged and rejected records, and load status."""
    with_state = responses.join_state_abbr(
        raw_responses, states, "request_state", "left"
    )
    records = responses.explode_response_records(responses.parse_responses(with_state))
    is_record = F.col("record_number").isNotNull()
    count_conditions = {
        "record_count": is_record,
        "short_records": is_record & (F.size("cells") < F.col("width")),
        "long_records": is_record & (F.size("cells") > F.col("width")),
        "rejected_records": is_record & F.col("fault").isNotNull(),
    }
    audit = materialize(
        records.groupBy(
            "response_id", "file_name", "fetched_at", "state_abbr", "verdict"
        ).agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
    )
    is_loadable = responses.is_good() & F.col("state_abbr").isNotNull()
    with_load_flag = flag_latest_records(
        audit, ["file_name"], responses.RESPONSE_ORDER_COLUMNS, is_loadable, "is_loaded"
    )
    return with_load_flag.select(
        "response_id", "verdict", *count_conditions, "is_loaded"
    )
