"""Metro lookups. A metro is a named reporting area made up of one or more markets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.operators.joins import broadcast_if_small


def get_metro_markets(lookup: DataFrame, metro: str | None = None) -> DataFrame:
    """Return distinct (``short_name``, ``msa_md``) pairs, optionally filtered to one metro."""
    pairs = lookup.select("short_name", "msa_md")
    if metro is not None:
        pairs = pairs.filter(F.col("short_name") == metro)
    return broadcast_if_small(pairs).distinct()


def join_metros(df: DataFrame, metros: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``short_name``. A row whose market belongs to two metros appears once for each."""
    return df.join(metros, "msa_md", how)


def missing_markets(lookup: DataFrame, denials: DataFrame) -> DataFrame:
    """Return target markets with no rows in the denial mart, which suggests a partial load."""
    covered_markets = denials.select("msa_md").distinct()
    return (
        lookup.join(covered_markets, "msa_md", "left_anti")
        .select("msa_md", "short_name")
        .distinct()
    )
