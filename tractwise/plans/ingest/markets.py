"""Load the manually maintained list of target markets, the only source of market names."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.numbers import parse_integer
from tractwise.schemas import MARKET_COLUMNS, MARKET_LOOKUP
from tractwise.sources.csv_files import read_text_table
from tractwise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REJECTED_MARKETS_TABLE = "rejected_markets"


def read_market_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the market CSV as strings to preserve leading zeros in state codes."""
    return read_text_table(spark, path, MARKET_COLUMNS, multi_line=True)


def filter_valid_markets(market_list: DataFrame) -> DataFrame:
    """Keep the rows whose market code parses as an integer, without casting it."""
    return market_list.filter(parse_integer("msa_md").isNotNull())


def build_market_lookup(market_list: DataFrame) -> DataFrame:
    """Build the lookup table from the valid rows, casting the market code to an integer."""
    return filter_valid_markets(market_list).withColumn(
        "msa_md", parse_integer("msa_md")
    )


def get_market_states(market_list: DataFrame) -> DataFrame:
    """Return the distinct states of the valid markets, in the target states schema."""
    markets_with_state = filter_valid_markets(market_list).dropna(
        subset=["state_fips", "state_abbr"]
    )
    return markets_with_state.groupBy("state_fips").agg(
        F.min("state_abbr").alias("state_abbr")
    )


def load_markets(warehouse: Warehouse, market_list: DataFrame) -> DataFrame:
    """Overwrite the market lookup and rejected markets tables, and return the lookup."""
    observation = Observation()
    rejected = market_list.filter(parse_integer("msa_md").isNull())
    warehouse.replace(
        REJECTED_MARKETS_TABLE,
        rejected.observe(observation, F.count("*").alias("rows")),
    )
    if observation.get["rows"]:
        log.warning(
            "%d market rows were rejected; see %s",
            observation.get["rows"],
            REJECTED_MARKETS_TABLE,
        )
    return warehouse.replace(MARKET_LOOKUP, build_market_lookup(market_list))
