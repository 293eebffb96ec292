"""Update the denial mart incrementally by merging each batch's counts into the stored counts.

Counts are stored for all tracts, including those below the application threshold, because a
later batch can bring them up to it.
"""

import logging

from pyspark.sql import DataFrame

from tractwise.plans.marts import denials
from tractwise.plans.marts.staging import stage_applications
from tractwise.schemas import TRACT_DENIALS
from tractwise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

INCREMENTAL_COUNTS_TABLE = "delivered_tract_counts"


def add_delivery(
    warehouse: Warehouse, batch_id: str, raw_df: DataFrame, lookup: DataFrame
) -> bool:
    """Merge a batch of raw applications into the counts. Return False if already applied.

    The batch ID is committed atomically with the counts, so retries are idempotent.
    """
    applied_ids = warehouse.notes(INCREMENTAL_COUNTS_TABLE).get("deliveries", [])
    if batch_id in applied_ids:
        log.info("delivery %s was applied before", batch_id)
        return False
    counts = denials.count_outcomes(stage_applications(raw_df, lookup))
    if applied_ids:
        counts = denials.merge_counts(
            warehouse.read(INCREMENTAL_COUNTS_TABLE).unionByName(counts)
        )
    warehouse.replace(
        INCREMENTAL_COUNTS_TABLE, counts, notes={"deliveries": [*applied_ids, batch_id]}
    )
    return True


def publish_mart(
    warehouse: Warehouse, minimum: int = denials.MIN_APPLICATIONS
) -> DataFrame:
    """Rebuild the denial mart from the counts of all batches applied so far."""
    mart = denials.build_mart_from_counts(
        warehouse.read(INCREMENTAL_COUNTS_TABLE), minimum=minimum
    )
    return warehouse.replace(TRACT_DENIALS, mart)
