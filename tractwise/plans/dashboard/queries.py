"""Queries that build the dashboard datasets from a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession
from tractwise.plans.dataset import Dataset
from tractwise.schemas import MARKET_LOOKUP, OPPORTUNITY_SCORE
from tractwise.sources.warehouse import Warehouse
