"""Access to a folder of input tables and the derived DataFrames shared by most queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tractwise.plans.ingest.gazetteer import centroids
from tractwise.plans.ingest.markets import build_market_lookup
from tractwise.plans.marts.denials import tract_denials
from tractwise.plans.marts.metros import get_metro_markets
from tractwise.plans.marts.scoring import join_demographics, opportunity_score
from tractwise.plans.marts.staging import (
    filter_decided_purchases,
    stage_demographics,
    cast_financial_columns,
)
from tractwise.schemas import INPUT_SCHEMAS
from tractwise.sources.warehouse import Warehouse


class Dataset:
    """A folder with one ``<table>.parquet`` for each table in ``INPUT_SCHEMAS``.

    Only the tables that a query uses need to exist.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def __repr__(self) -> str:
        return f"Dataset({self.folder!r})"

    def path(self, name: str) -> str:
        """Return the path of an input table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self.path(name))

    def link(self, name: str, warehouse: Warehouse, table: str) -> DataFrame:
        """Register an input table as a warehouse table without copying its data."""
        return warehouse.link(table, self.path(name), INPUT_SCHEMAS[name])

    @cached_property
    def lookup(self) -> DataFrame:
        """The target market lookup table, with typed columns."""
        return build_market_lookup(self.table("market_lookup"))

    @cached_property
    def metros(self) -> DataFrame:
        """The mapping between metros and their markets."""
        return get_metro_markets(self.lookup)

    @cached_property
    def staged(self) -> DataFrame:
        """Home purchase applications with a credit decision in the target markets."""
        return filter_decided_purchases(self.table("applications"), self.lookup)

    @cached_property
    def purchases(self) -> DataFrame:
        """The ``staged`` applications with their financial columns cast to numeric types."""
        return cast_financial_columns(self.staged)

    @cached_property
    def demographics(self) -> DataFrame:
        """Demographics for populated tracts."""
        return stage_demographics(self.table("tract_survey"))

    @cached_property
    def denials(self) -> DataFrame:
        """The denial mart."""
        return tract_denials(self.staged)

    @cached_property
    def profiled_denials(self) -> DataFrame:
        """Tract denials joined to demographics: the score mart before ranking."""
        return join_demographics(self.denials, self.demographics)

    @cached_property
    def scores(self) -> DataFrame:
        """The score mart."""
        return opportunity_score(self.denials, self.demographics)

    @cached_property
    def centroids(self) -> DataFrame:
        """The centroid of each tract."""
        return centroids(self.table("tract_gazetteer"))
