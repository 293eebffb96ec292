"""Full refresh from landing files to the published score mart, resumable after any stage."""

import logging
from collections.abc import Callable
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from tractwise.plans.ingest.applications import (
    StagedBatch,
    load_years,
    write_staged_batch,
)
from tractwise.plans.ingest.demographics import load_demographics
from tractwise.plans.ingest.markets import load_markets
from tractwise.plans.marts import transform
from tractwise.schemas import OPPORTUNITY_SCORE
from tractwise.sources import filesystem
from tractwise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class RunJournal:
    """Checkpoints for the completed stages of a run, stored under the warehouse root."""

    def __init__(self, warehouse: Warehouse, run_id: str):
        self.spark = warehouse.spark
        self.folder = f"{warehouse.root}/_runs/{run_id}"

    def remember(self, stage: str, func: Callable[[], Any]) -> Any:
        """Return a stage's JSON result, running and checkpointing it first if needed."""
        checkpoint_path = f"{self.folder}/{stage}.json"
        if filesystem.exists(self.spark, checkpoint_path):
            log.info("stage %s finished earlier", stage)
        else:
            filesystem.create_json(self.spark, checkpoint_path, func())
            log.info("stage %s finished", stage)
        return filesystem.read_json(self.spark, checkpoint_path)

    def once(self, stage: str, func: Callable[..., Any], *args: Any) -> None:
        """Run a stage for its side effects, skipping it if it has already completed."""

        def run_stage() -> str:
            func(*args)
            return "finished"

        self.remember(stage, run_stage)


def run_refresh(
    warehouse: Warehouse,
    run_id: str,
    extract_lines: DataFrame,
    responses: DataFrame,
    states: DataFrame,
    market_list: DataFrame,
    strict: bool = False,
    allow_missing_states: bool = False,
) -> DataFrame:
    """Load both sources, transform them and return the stored scores.

    Rerunning with the same ``run_id`` resumes from the first incomplete stage; a new ID refreshes
    everything. Markets without data are reported but do not fail the run. With ``strict``, an
    invalid file, line, response or number fails the run before the marts are modified.
    """
    journal = RunJournal(warehouse, run_id)
    stage_extracts = partial(write_staged_batch, warehouse, extract_lines, strict)
    batch = StagedBatch(*journal.remember("extracts", stage_extracts))
    for year in batch.years:
        journal.once(f"applications_{year}", load_years, warehouse, batch, [year])
    survey_args = responses, states, strict, allow_missing_states
    journal.once("demographics", load_demographics, warehouse, *survey_args)
    journal.once("markets", load_markets, warehouse, market_list)

    # Views are session-scoped and cheap to create, so every attempt republishes them.
    transform.publish_staged_applications(warehouse, strict)
    transform.publish_staged_demographics(warehouse)
    journal.once("denial_mart", transform.build_denial_mart, warehouse)
    journal.once("score_mart", transform.build_score_mart, warehouse)
    transform.check_coverage(warehouse)
    return warehouse.read(OPPORTUNITY_SCORE)
