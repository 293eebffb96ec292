"""Parse CSV stored in a string column, where each row may have a different header.

``from_csv`` requires one schema for all rows and does not report a line's actual cell count, so
lines are split into arrays instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tractwise.functions import ColumnOrName, as_column

# Matches one cell and its trailing comma, anchored at the end of the previous match.
_CELL_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",][^,]*+|),'
# Appended to each line. It cannot occur within a line and matches only if all earlier cells did.
_SENTINEL_CELL = ",\n,"


def first_line(body: ColumnOrName) -> Column:
    """Return the text before the first line feed."""
    return F.substring_index(body, "\n", 1)


def split_lines(body: ColumnOrName) -> Column:
    """Split text into lines on LF or CRLF."""
    return F.split(F.replace(body, F.lit("\r\n"), F.lit("\n")), "\n")


def split_cells(line: ColumnOrName) -> Column:
    """Split a CSV line into unquoted cells. Malformed quoting yields an empty array."""
    line = as_column(line)
    matches = F.regexp_extract_all(
        F.concat(line, F.lit(_SENTINEL_CELL)), F.lit(_CELL_PATTERN), 1
    )
    parsed_cells = F.flatten(F.transform(F.array(matches), _unquote_if_complete))
    return F.when(line.contains('"'), parsed_cells).otherwise(F.split(line, ","))


def parse_header(line: ColumnOrName) -> Column:
    """Parse a header into unquoted, trimmed column names, replacing hyphens with underscores."""
    stripped = F.regexp_replace(line, r'(?<![^,]) +(?=")|(?<=") +(?=,|\r?\z)|\r\z', "")
    return F.transform(
        split_cells(stripped), lambda name: F.translate(F.trim(name), "-", "_")
    )


def _unquote_if_complete(matches: Column) -> Column:
    has_sentinel = F.try_element_at(matches, F.lit(-1)) == "\n"
    cells = F.slice(matches, 1, F.when(has_sentinel, F.size(matches) - 1).otherwise(0))
    return F.transform(cells, _unquote)


def _unquote(cell: Column) -> Column:
    unescaped = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.startswith('"'), unescaped).otherwise(cell)
