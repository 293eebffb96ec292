"""String expressions for identifiers, null markers and row fingerprints."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tractwise.functions import ColumnOrName, as_column

# Values that represent null in application files.
NULL_MARKERS = ("NA", "")

# Number of digits in a tract id and in each of its three components.
ID_WIDTHS = {"census_tract": 11, "state": 2, "county": 3, "tract": 6}


def null_if_marker(
    value: ColumnOrName, markers: Sequence[str] = NULL_MARKERS
) -> Column:
    """Replace exact matches of a null marker with null. Variants like 'na' or 'N/A' are kept."""
    value = as_column(value)
    return F.when(~value.isin(*markers), value)


def zero_pad(identifier: ColumnOrName, width: int) -> Column:
    """Cast to string and left-pad with zeros to ``width``, without truncating longer values."""
    text = as_column(identifier).cast("string")
    return F.when(F.length(text) < width, F.lpad(text, width, "0")).otherwise(text)


def normalize_tract_id(identifier: ColumnOrName) -> Column:
    """Zero-pad or truncate a numeric or string tract id to exactly 11 characters."""
    return F.lpad(as_column(identifier).cast("string"), ID_WIDTHS["census_tract"], "0")


def build_tract_id(
    state: ColumnOrName, county: ColumnOrName, tract: ColumnOrName
) -> Column:
    """Concatenate the state, county and tract codes into a tract id."""
    return F.concat(state, county, tract)


def extract_county_fips(census_tract: ColumnOrName) -> Column:
    """Extract the state and county FIPS prefix from a tract id."""
    return F.substring(census_tract, 1, ID_WIDTHS["state"] + ID_WIDTHS["county"])


def serialize_row(*columns: ColumnOrName) -> Column:
    """Serialize columns as a JSON array, preserving nulls, empty strings and field boundaries."""
    values = [as_column(column).cast("string") for column in columns]
    return F.to_json(F.array(*values))


def fingerprint(values: ColumnOrName) -> Column:
    """Hash a string array with SHA-256, so comparing wide rows shuffles only 32 bytes per row."""
    return F.unhex(F.sha2(F.to_json(values), 256))


def safe_partition_value(*columns: ColumnOrName) -> Column:
    """Build a readable, filesystem-safe partition value that is unique to the column values.

    Raw values make poor directory names: empty strings become null, and storage systems differ
    in how they handle case, accents and slashes.
    """
    slug = F.regexp_replace(F.concat_ws("-", *columns), "[^A-Za-z0-9]+", "-")
    digest = F.sha2(serialize_row(*columns), 256)
    return F.concat(F.substring(slug, 1, 40), F.lit("_"), F.substring(digest, 1, 20))
