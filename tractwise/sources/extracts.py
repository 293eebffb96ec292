"""Parse application extracts: CSV files whose headers vary from file to file.

A *landing* is one download of a file, stored as a row with the file's text in ``body``. A file can
land several times, and a landing may contain an error page. Spark's CSV reader would match columns
by position and silently swap values, so each line is parsed against its own file's header.
"""

import re
import zlib
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions import ColumnOrName, with_pushdown_barrier
from tractwise.functions.delimited import (
    first_line,
    parse_header,
    split_cells,
    split_lines,
)
from tractwise.functions.text import NULL_MARKERS, null_if_marker
from tractwise.operators.joins import BROADCAST_ROWS, salted_join_summary, anti_join_ids
from tractwise.operators.reshaping import repeat_rows
from tractwise.schemas import APPLICATION_COLUMNS
from tractwise.sources.scratch import materialize, materialize_with_metrics

# Column name that distinguishes a valid extract from an error page.
HEADER_TOKEN = "activity_year"
# Sort order for deduplicating a file's landings; the latest takes precedence.
LANDING_ORDER_COLUMNS = ("landed_at", "extract_id")
# Captures the year and market in a file name such as applications_2023_12345.csv.
FILE_NAME_PATTERN = r"_(\d{4})_(\d+)"
RAGGED_LINE = "ragged_line"
# Map column holding values outside the application schema; null if the file has no extra columns.
EXTRA_COLUMNS = "further_columns"
# Column names used internally by the loads, which source columns must not collide with.
_RESERVED_NAMES = {
    *("extract_id", "file_name", "request_year", "request_market", EXTRA_COLUMNS),
    *("kind", "slice", "part", "line_number", "reason", "line"),
}


def has_header(body: ColumnOrName = "body") -> Column:
    """Return whether the text starts with an extract header line. False for null."""
    return F.coalesce(first_line(body).contains(HEADER_TOKEN), F.lit(False))


def landing_error() -> Column:
    """Return a landing's error code, 'no_body' or 'bad_header', or null if it is valid."""
    is_empty = F.coalesce(F.octet_length("body"), F.lit(0)) == 0
    return F.when(is_empty, "no_body").when(~has_header(), "bad_header")


def looks_cut() -> Column:
    """Return whether a landing has a valid header but appears truncated (no trailing newline)."""
    return has_header() & ~F.col("body").endswith("\n")


def get_latest_valid(landings: DataFrame) -> DataFrame:
    """Return the latest landing with a valid header for each file."""
    return get_latest_valid_and_invalid(landings).filter(has_header())


def get_latest_valid_and_invalid(
    landings: DataFrame, max_broadcast_files: int = BROADCAST_ROWS
) -> DataFrame:
    """Return the latest valid landing for each file, plus all invalid landings."""
    return _deduplicate_valid_landings(landings, F.max_by, max_broadcast_files)


def get_earliest_valid(landings: DataFrame) -> DataFrame:
    """Return the earliest landing with a valid header for each file."""
    return _deduplicate_valid_landings(landings, F.min_by, BROADCAST_ROWS).filter(
        has_header()
    )


def explode_landing_lines(landings: DataFrame) -> DataFrame:
    """Explode landings into one row per non-empty line, keeping all columns except ``body``.

    ``line_number`` 1 is the header. Every landing has that row; an invalid one has only that row.
    ``fault`` is the landing's error code, or 'ragged_line' if the cell count differs from the
    header's. Use ``is_valid_record`` and ``record_columns`` to read the remaining lines.
    """
    validated = landings.withColumn("fault", landing_error())
    header_line = F.coalesce(first_line("body"), F.lit(""))
    lines = F.when(F.col("fault").isNull(), split_lines("body")).otherwise(
        F.array(header_line)
    )
    numbered_lines = (
        _with_column_positions(validated, header_line)
        .select("*", F.posexplode(lines).alias("line_index", "line"))
        .withColumn("line_number", F.col("line_index") + 1)
        .drop("body", "line_index")
    )
    return _with_parsed_cells(numbered_lines)


def read_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of extract files into rows like those of ``explode_landing_lines``.

    Files are read line by line so that a file of any size can be split across tasks. The
    trade-off is that only the header has a ``line_number``.
    """
    raw_lines = spark.read.text(path, lineSep="\n")
    lines = raw_lines.select(
        _normalize_uri("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.when(F.col("value").endswith("\r"), F.expr("left(value, length(value) - 1)"))
        .otherwise(F.col("value"))
        .alias("line"),
    )
    # A task cannot distinguish the header from an identical later line, so those lines are
    # counted here, filtered out of the second pass and restored from the count.
    headers = (
        lines.withColumn(
            "place", F.struct("split_start", F.monotonically_increasing_id(), "line")
        )
        .filter((F.col("split_start") == 0) | has_header("line"))
        .groupBy("path", F.when(has_header("line"), F.col("line")))
        .agg(F.min("place").alias("place"), F.count("*").alias("copies"))
        .groupBy("path")
        .agg(
            F.min("place")["line"].alias("body"),
            F.min_by("copies", "place").alias("copies"),
        )
    )
    # The scan returns no rows for empty files, so take the paths from its file listing.
    file_paths = spark.createDataFrame(
        pa.table({"path": pa.array(raw_lines.inputFiles(), pa.string())})
    )
    file_metadata = _extract_file_metadata(file_paths).join(headers, "path", "left")
    files = materialize(
        _with_column_positions(
            file_metadata.withColumn("fault", landing_error()), F.col("body")
        )
    )

    is_valid = F.col("fault").isNull()
    header_counts = files.withColumn(
        "copies", F.when(is_valid, F.col("copies")).otherwise(1)
    )
    header_lines = repeat_rows(header_counts, "copies").withColumns(
        {
            "line": F.coalesce("body", F.lit("")),
            "line_number": F.when(F.col("copy_number") == 1, 1),
        }
    )
    data_lines = lines.join(files.filter(is_valid), "path").filter("line != body")
    all_lines = header_lines.unionByName(data_lines, allowMissingColumns=True)
    return _with_parsed_cells(
        all_lines.drop("path", "split_start", "body", "copies", "copy_number")
    )


def is_valid_record() -> Column:
    """Return whether a line is a valid record rather than a header or a line to quarantine."""
    return F.col("fault").isNull() & ~is_first_line()


def is_first_line() -> Column:
    """Return whether a line is the first of its landing. Every landing has exactly one."""
    return F.col("line_number").eqNullSafe(1)


def record_columns(markers: Sequence[str] = NULL_MARKERS) -> list[Column]:
    """Return a line's application columns, resolved by name, followed by ``EXTRA_COLUMNS``.

    Missing columns and null markers become null. Storing the map is faster than dropping it: its
    lambda stops whole-stage codegen from fusing all 30 columns into a method too large for the JIT.
    """
    known_columns = [
        null_if_marker(F.expr(f"get(cells, known_places[{index}])"), markers).alias(
            name
        )
        for index, name in enumerate(APPLICATION_COLUMNS)
    ]
    extra_map = F.map_from_arrays(
        "further_names", _get_cells_at("further_places", markers)
    )
    return [
        *known_columns,
        F.when(F.size("further_names") > 0, extra_map).alias(EXTRA_COLUMNS),
    ]


def further_columns(lines: DataFrame) -> dict[str, Column]:
    """Return a string column per extra header name, read from the map in ``record_columns``.

    Names that are reserved or not lowercase identifiers are sanitized and get a checksum suffix.
    """
    # A notice can look like a header, so headers with no known column also need a valid record.
    has_known_column = F.array_max("known_places") >= 0
    schema_lines = lines.filter(~has_known_column | is_first_line()).filter(
        has_known_column | is_valid_record()
    )
    columns = {}
    for (name,) in sorted(
        schema_lines.select(F.explode("further_names")).distinct().collect()
    ):
        sanitized = re.sub("[^a-z0-9_]+", "_", name.lower())[:100]
        if sanitized != name or name in _RESERVED_NAMES or not name[:1].isalpha():
            sanitized = (
                f"{sanitized.strip('_') or 'column'}_{zlib.crc32(name.encode()):08x}"
            )
        columns[sanitized] = F.try_element_at(EXTRA_COLUMNS, F.lit(name))
    return columns


def parse_full_records(lines: DataFrame) -> DataFrame:
    """Parse valid lines into records with their request metadata and all source columns."""
    metadata_columns = ["request_year", "request_market", "file_name"]
    records = lines.filter(is_valid_record()).select(
        *metadata_columns, *record_columns()
    )
    return records.withColumns(further_columns(lines)).drop(EXTRA_COLUMNS)


def record_values() -> Column:
    """Return a line's application column values as a single array."""
    return _get_cells_at("known_places", NULL_MARKERS)


def get_valid_record_lines(landings: DataFrame) -> DataFrame:
    """Return the rows of ``explode_landing_lines`` that are valid records."""
    return explode_landing_lines(landings).filter(is_valid_record())


def read_records(
    landings: DataFrame, metadata_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the valid records in the landings, preceded by the landings' ``metadata_columns``."""
    return get_valid_record_lines(landings).select(*metadata_columns, *record_columns())


def _deduplicate_valid_landings(
    landings: DataFrame, agg_func: Callable[..., Column], max_broadcast_files: int
) -> DataFrame:
    """Keep the valid landing that ``agg_func`` selects for each file, plus all invalid landings.

    Selection uses only names and timestamps, across all years, so no body is shuffled and filters
    on the result are still pushed down to the scan. The selected IDs are broadcast if at most
    ``max_broadcast_files`` files have duplicate landings.
    """
    valid_landings = landings.filter(has_header()).select(
        "file_name", *LANDING_ORDER_COLUMNS
    )
    selected_id = agg_func("extract_id", F.struct(*LANDING_ORDER_COLUMNS)).alias(
        "chosen_id"
    )
    selected_per_file, metrics = materialize_with_metrics(
        valid_landings.groupBy("file_name")
        .agg(selected_id, F.count("*").alias("copies"))
        .filter("copies > 1"),
        files=F.count("*"),
    )
    is_duplicate = F.coalesce(F.col("extract_id") != F.col("chosen_id"), F.lit(False))
    if metrics["files"] <= max_broadcast_files:
        joined = landings.join(F.broadcast(selected_per_file), "file_name", "left")
        return joined.filter(~(is_duplicate & has_header())).select(*landings.columns)
    duplicates = salted_join_summary(
        valid_landings, selected_per_file, ["file_name"], "copies", ["extract_id"]
    ).filter(is_duplicate)
    return anti_join_ids(landings, duplicates, "extract_id")


def _get_cells_at(positions_column: str, markers: Sequence[str]) -> Column:
    return F.transform(
        positions_column, lambda pos: null_if_marker(F.get("cells", pos), markers)
    )


def _normalize_uri(uri: ColumnOrName) -> Column:
    """Normalize URIs of the form ``file:///x`` to ``file:/x``."""
    return F.regexp_replace(uri, r"\A(\w+):///", "$1:/")


def _extract_file_metadata(file_paths: DataFrame) -> DataFrame:
    """Derive landing metadata columns from each file's path."""
    encoded_name = F.substring_index("path", "/", -1)
    file_name = F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))
    return file_paths.select(
        _normalize_uri("path").alias("path"),
        F.xxhash64("path").alias("extract_id"),
        file_name.alias("file_name"),
        F.coalesce(
            F.regexp_extract(file_name, FILE_NAME_PATTERN, 1).try_cast("int"),
            F.raise_error(
                F.concat(F.lit("no year and market in the file name "), file_name)
            ),
        ).alias("request_year"),
        F.regexp_extract(file_name, FILE_NAME_PATTERN, 2).alias("request_market"),
    )


def _with_column_positions(files: DataFrame, header_line: Column) -> DataFrame:
    """Resolve column positions from the header once per file rather than once per line."""

    def get_positions(names: Column) -> Column:
        return F.transform(
            names, lambda name: (F.array_position("header", name) - 1).cast("int")
        )

    known_names = F.split(F.lit(",".join(APPLICATION_COLUMNS)), ",")
    extra_names = F.array_except("header", known_names)
    header = F.when(F.col("fault").isNull(), parse_header(header_line))
    return files.withColumn("header", header).withColumns(
        {
            "width": F.size("header"),
            "known_places": get_positions(known_names),
            "further_names": extra_names,
            "further_places": get_positions(extra_names),
        }
    )


def _with_parsed_cells(lines: DataFrame) -> DataFrame:
    is_ragged = ~is_first_line() & (F.size("cells") != F.greatest("width", F.lit(1)))
    return (
        lines.filter(is_first_line() | (F.col("line") != ""))
        .select("*", with_pushdown_barrier(split_cells("line")).alias("cells"))
        .withColumn("fault", F.coalesce("fault", F.when(is_ragged, RAGGED_LINE)))
    )
