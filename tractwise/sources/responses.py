"""Parse census survey API responses: JSON arrays of rows in which the first row is the header."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions import with_pushdown_barrier
from tractwise.functions.numbers import parse_integer
from tractwise.functions.text import build_tract_id, null_if_marker
from tractwise.operators.joins import broadcast_if_small
from tractwise.operators.ordering import get_latest_records
from tractwise.schemas import SURVEY_COLUMNS, SURVEY_VARIABLES

VALID = "good"
# Sort orders for deduplicating responses per page and records per tract; the latest is kept.
RESPONSE_ORDER_COLUMNS = ("fetched_at", "response_id")
RECORD_ORDER_COLUMNS = (*RESPONSE_ORDER_COLUMNS, "record_number")
# Captures the state code in a file name such as survey_06.json.
FILE_NAME_PATTERN = r"_(\d{2})(?!\d)"

# Header names exactly as the API returns them.
_TRACT_ID_FIELDS = ("state", "county", "tract")
_FIELDS = ("NAME", *_TRACT_ID_FIELDS, *(code.upper() for code in SURVEY_VARIABLES))
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_OF_BODY_SENTINEL = "end of body"


def read_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Read responses saved one per file, using the schema of the responses table."""
    file_name = F.col("_metadata.file_name")
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(
            F.xxhash64("path", "modificationTime").alias("response_id"),
            file_name.alias("file_name"),
            F.regexp_extract(file_name, FILE_NAME_PATTERN, 1).alias("request_state"),
            F.col("modificationTime").alias("fetched_at"),
            F.lit(200).alias("http_status"),
            F.col("content").cast("string").alias("body"),
        )
    )


def join_state_abbr(
    df: DataFrame, states: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Add ``state_abbr`` for the FIPS code in ``join_key``, dropping unmatched rows by default."""
    state_lookup = states.select(F.col("state_fips").alias(join_key), "state_abbr")
    return df.join(broadcast_if_small(state_lookup), join_key, how)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with a ``verdict`` status, plus ``header`` and ``records`` if valid."""
    # from_json ignores content after the first value. A sentinel appended to the body detects
    # this, as it is parsed next only if there is no trailing content.
    wrapped_body = F.concat(
        F.lit("["), "body", F.lit(f', [["{_END_OF_BODY_SENTINEL}"]]]')
    )
    values = F.from_json(
        wrapped_body, "array<array<array<string>>>", _STRICT_JSON_OPTIONS
    )
    parsed = responses.select("*", with_pushdown_barrier(values).alias("values"))

    rows = F.get("values", 0)
    is_table = (
        (F.get("values", 1) == F.array(F.array(F.lit(_END_OF_BODY_SENTINEL))))
        & (F.size(rows) > 0)
        & ~F.exists(rows, lambda row: row.isNull())
    )
    parse_status = (
        F.when(F.col("http_status") >= 400, "http_error")
        .when(F.coalesce(F.octet_length("body"), F.lit(0)) == 0, "no_body")
        .when(is_table, VALID)
        .otherwise("unparsable")
    )
    payload_columns = {
        "header": F.when(is_good(), F.get(rows, 0)),
        "records": F.when(is_good(), F.slice(rows, 2, F.size(rows))),
    }
    return (
        parsed.withColumn("verdict", parse_status)
        .withColumns(payload_columns)
        .drop("body", "values")
    )


def is_good() -> Column:
    """Return whether a parsed response is valid: the request succeeded and the body is a table."""
    return F.col("verdict") == VALID


def get_latest_valid_and_invalid(parsed: DataFrame) -> DataFrame:
    """Return the latest valid response for each page, plus all invalid responses."""
    keyed = parsed.withColumn("bad_id", F.when(~is_good(), F.col("response_id")))
    return get_latest_records(
        keyed, ["file_name", "bad_id"], RESPONSE_ORDER_COLUMNS
    ).drop("bad_id")


def explode_response_records(parsed: DataFrame) -> DataFrame:
    """Explode parsed responses into one typed row per record, keeping the response columns.

    A response without records yields one row with a null ``record_number``. ``fault`` is the
    ``verdict`` of an invalid response, or 'no_tract_id' for a record with an incomplete tract ID.
    """

    # Search from the end so that a duplicate header name resolves to its last occurrence.
    def get_last_position(name: Column) -> Column:
        reverse_position = F.array_position(F.reverse("header"), name)
        return F.when(reverse_position > 0, F.size("header") - reverse_position).cast(
            "int"
        )

    def get_cell(field: str) -> Column:
        return F.get("cells", F.col("places")[_FIELDS.index(field)])

    fields = {
        name.lower(): null_if_marker(get_cell(name), [""])
        for name in ("NAME", *_TRACT_ID_FIELDS)
    }
    fields.update(
        {code: parse_integer(get_cell(code.upper())) for code in SURVEY_VARIABLES}
    )
    is_missing_id = F.col("record_number").isNotNull() & F.col("census_tract").isNull()
    return (
        parsed.withColumn(
            "places", F.transform(F.lit(list(_FIELDS)), get_last_position)
        )
        .withColumn("width", F.size("header"))
        .select("*", F.posexplode_outer("records").alias("record_index", "cells"))
        .withColumns({**fields, "record_number": F.col("record_index") + 1})
        .withColumn("census_tract", build_tract_id(*_TRACT_ID_FIELDS))
        .withColumn(
            "fault",
            F.when(~is_good(), F.col("verdict")).when(is_missing_id, "no_tract_id"),
        )
        .drop("header", "records", "places", "record_index")
    )


def accepted(
    records: DataFrame, metadata_columns: Sequence[str] = RECORD_ORDER_COLUMNS
) -> DataFrame:
    """Select survey and metadata columns from the valid rows of ``explode_response_records``."""
    return records.filter(F.col("census_tract").isNotNull()).select(
        *SURVEY_COLUMNS, *metadata_columns
    )


def rejected(records: DataFrame) -> DataFrame:
    """Return the invalid responses and records from ``explode_response_records``, with reasons."""
    return records.filter(F.col("fault").isNotNull()).select(
        "response_id",
        "file_name",
        "record_number",
        F.col("fault").alias("reason"),
        "cells",
    )
