"""Streaming upsert of survey responses that keeps the latest record for each tract."""

from pyspark.sql import DataFrame

from tractwise.plans.ingest.demographics import parse_target_state_responses
from tractwise.plans.maintenance.editions import get_latest_tract_records
from tractwise.schemas import SURVEY_COLUMNS
from tractwise.sources import responses
from tractwise.sources.warehouse import Warehouse
from tractwise.streaming.job import StreamJob


class SurveyStream(StreamJob):
    """Maintains the most recently fetched record for each tract, regardless of arrival order."""

    source = "survey_responses"
    table = "streamed_demographics"
    quarantine = "streamed_demographic_quarantine"

    def __init__(self, warehouse: Warehouse, states: DataFrame):
        super().__init__(warehouse)
        self.states = states

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        records_df = responses.explode_response_records(
            parse_target_state_responses(batch_df, self.states)
        )
        self.store_batch(self.quarantine, batch_id, responses.rejected(records_df))
        self.fold(
            self.table,
            batch_id,
            responses.accepted(records_df),
            get_latest_tract_records,
        )

    def result(self) -> DataFrame:
        return super().result().select(*SURVEY_COLUMNS, "response_id", "fetched_at")
