"""Transform job: builds the staging views and marts from a warehouse's raw tables.

Each step reads its input by name and fully overwrites its output, so the job is idempotent
and can be rerun after a failure at any point.
"""

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise import schemas
from tractwise.plans.ingest.markets import load_markets
from tractwise.plans.marts import staging
from tractwise.plans.marts.denials import MIN_APPLICATIONS, tract_denials
from tractwise.plans.marts.metros import missing_markets
from tractwise.plans.marts.scoring import (
    DEFAULT_WEIGHTS,
    ScoreWeights,
    opportunity_score,
)
from tractwise.sources.scratch import materialize_with_metrics
from tractwise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RELATIONS = (
    schemas.MARKET_LOOKUP,
    schemas.STAGED_APPLICATIONS,
    schemas.STAGED_DEMOGRAPHICS,
    schemas.TRACT_DENIALS,
    schemas.OPPORTUNITY_SCORE,
)


def run_transform(
    warehouse: Warehouse,
    market_list: DataFrame,
    minimum: int = MIN_APPLICATIONS,
    weights: ScoreWeights = DEFAULT_WEIGHTS,
    strict: bool = False,
) -> None:
    """Load the market list, then publish the staging views and rebuild both marts."""
    load_markets(warehouse, market_list)
    publish_staged_applications(warehouse, strict)
    publish_staged_demographics(warehouse)
    build_denial_mart(warehouse, minimum)
    build_score_mart(warehouse, weights)


def publish_staged_applications(
    warehouse: Warehouse, strict: bool = False
) -> DataFrame:
    """Create or replace the staging view over the raw applications."""
    if strict:
        staging.raise_if_malformed(
            staging.find_malformed_rows(warehouse.read(schemas.RAW_APPLICATIONS))
        )
    tables = schemas.RAW_APPLICATIONS, schemas.MARKET_LOOKUP
    return warehouse.publish_view(
        schemas.STAGED_APPLICATIONS, staging.stage_applications, *tables
    )


def publish_staged_demographics(warehouse: Warehouse) -> DataFrame:
    """Create or replace the staging view over the raw demographics."""
    return warehouse.publish_view(
        schemas.STAGED_DEMOGRAPHICS,
        staging.stage_demographics,
        schemas.RAW_DEMOGRAPHICS,
    )


def build_denial_mart(
    warehouse: Warehouse, minimum: int = MIN_APPLICATIONS
) -> DataFrame:
    """Rebuild the denial mart from the staged applications."""
    mart = tract_denials(warehouse.read(schemas.STAGED_APPLICATIONS), minimum=minimum)
    return warehouse.replace(schemas.TRACT_DENIALS, mart)


def build_score_mart(
    warehouse: Warehouse, weights: ScoreWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Rebuild the score mart from the stored denial mart and the staged demographics."""
    denials = warehouse.read(schemas.TRACT_DENIALS)
    scores = opportunity_score(
        denials, warehouse.read(schemas.STAGED_DEMOGRAPHICS), weights
    )
    return warehouse.replace(schemas.OPPORTUNITY_SCORE, scores)


def check_coverage(warehouse: Warehouse) -> DataFrame:
    """Log whether the denial mart covers every target market and return the missing markets."""
    lookup = warehouse.read(schemas.MARKET_LOOKUP)
    denials = warehouse.read(schemas.TRACT_DENIALS)
    missing, metrics = materialize_with_metrics(
        missing_markets(lookup, denials), markets=F.count("*")
    )
    if metrics["markets"]:
        log.warning(
            "market coverage failed: %d markets have no tract", metrics["markets"]
        )
    else:
        log.info("market coverage passed")
    return missing


def describe_relations(warehouse: Warehouse) -> DataFrame:
    """Return the kind and the row, column and tract counts of each published relation."""
    return reduce(
        DataFrame.union, [_describe_relation(warehouse, name) for name in RELATIONS]
    )


def _describe_relation(warehouse: Warehouse, name: str) -> DataFrame:
    relation = warehouse.read(name)
    tract_count = (
        F.count_distinct("census_tract")
        if "census_tract" in relation.columns
        else F.lit(None)
    )
    return relation.agg(
        F.lit(name).alias("relation"),
        F.lit(warehouse.kind(name)).alias("kind"),
        F.count("*").alias("row_count"),
        F.lit(len(relation.columns)).alias("column_count"),
        tract_count.cast("bigint").alias("tract_count"),
    )
