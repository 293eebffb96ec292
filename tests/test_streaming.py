"""Tests for streaming jobs under out-of-order arrival, mid-batch failures and replayed batches."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.building import (
    make_application,
    make_arrow_table,
    make_csv_body,
    make_denied_application,
    make_df,
    make_landing,
)
from tests.comparing import assert_same_rows, run_sql, to_sorted_tuples
from tests.stopping import run_with_restarts
from tractwise.catalog import get_standalone_sql
from tractwise.sources.extracts import EXTRA_COLUMNS
from tractwise.streaming.applications import ApplicationStream, DenialStream
from tractwise.streaming.job import (
    RETAINED_VERSIONS,
    read_input_stream,
    replay_as_stream,
)
from tractwise.streaming.monitoring import DownloadAlerts, LandingMonitor
from tractwise.streaming.survey import SurveyStream

JOBS = {
    "stream_ingest_applications": lambda warehouse, dataset: ApplicationStream(
        warehouse
    ),
    "stream_tract_denials": lambda warehouse, dataset: DenialStream(
        warehouse, dataset.lookup
    ),
    "stream_survey_upsert": lambda warehouse, dataset: SurveyStream(
        warehouse, dataset.table("target_states")
    ),
    "stream_landing_monitor": lambda warehouse, dataset: LandingMonitor(warehouse),
    "stream_failed_download_alerts": lambda warehouse, dataset: DownloadAlerts(
        warehouse
    ),
}
HEADER = "activity_year\n"


def apply_batches_with_replay(job, *batches):
    """Apply each batch twice, simulating a failure before checkpointing, and yield the result."""
    for batch_id, rows in enumerate(batches):
        for _ in range(2):
            job.apply_batch(
                job.prepare(make_df(job.warehouse.spark, job.source, rows)), batch_id
            )
        yield job.result()


@pytest.mark.parametrize("name", JOBS)
def test_result_matches_sql_after_out_of_order_arrival_and_restarts(
    name, untidy, warehouse, tmp_path
):
    source = JOBS[name](warehouse, untidy).source
    rows = pq.read_table(untidy.path(source)).to_pylist()
    random.Random(0).shuffle(rows)

    def run_job():
        job = JOBS[name](warehouse, untidy)
        job.catch_up(
            read_input_stream(untidy.spark, str(tmp_path), source, files_per_batch=1)
        )
        return job

    for i, file_rows in enumerate([rows[::2], rows[1::2]]):
        pq.write_table(make_arrow_table(source, file_rows), tmp_path / f"{i}.parquet")
        job, num_restarts = run_with_restarts(run_job)
        assert num_restarts > 0
    result_df = job.close() if isinstance(job, DownloadAlerts) else job.result()
    assert_same_rows(
        result_df.drop(EXTRA_COLUMNS), run_sql(get_standalone_sql(name), untidy.folder)
    )


def test_single_file_archive_is_replayed_in_multiple_batches(untidy, warehouse):
    job = LandingMonitor(warehouse)
    query = job.start(
        replay_as_stream(untidy.spark, untidy.path(job.source), job.source, batches=3)
    )
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [30, 30, 30]


def test_only_newer_valid_landing_replaces_file_rows(warehouse):
    job = ApplicationStream(warehouse)
    results = apply_batches_with_replay(
        job,
        [
            make_landing(1, HEADER + "first\nragged,line\n", minute=10),
            make_landing(2, HEADER + "other\n", "b.csv"),
        ],
        [
            make_landing(3, None, minute=20),
            make_landing(4, HEADER + "older\n", minute=5),
        ],
        [make_landing(5, HEADER, minute=10)],
    )
    years = [sorted(row.activity_year for row in df.collect()) for df in results]
    assert years == [["first", "other"], ["first", "other"], ["other"]]
    quarantined_df = warehouse.read(job.quarantine).select("extract_id", "reason")
    assert to_sorted_tuples(quarantined_df) == [(1, "ragged_line"), (3, "no_body")]


def test_replacing_a_file_rewrites_only_its_bucket(warehouse):
    first_batch = [make_landing(i, HEADER + "old\n", f"{i}.csv") for i in range(20)]
    second_batch = [make_landing(20, HEADER + "new\n", "0.csv", minute=1)]
    results = apply_batches_with_replay(
        ApplicationStream(warehouse, buckets=4), first_batch, second_batch
    )
    (files_before, _), (files_after, row_count) = [
        (set(df.inputFiles()), df.count()) for df in results
    ]
    rewritten_dirs = {path.rpartition("/")[0] for path in files_before - files_after}
    assert (
        len(rewritten_dirs) == 1
        and len(files_before & files_after) >= 3
        and row_count == 20
    )


def test_alerts_skip_earlier_days_and_expire_old_versions(warehouse):
    job = DownloadAlerts(warehouse)
    minutes_per_day = 24 * 60
    daily_batches = [
        [make_landing(n, None, f"{n}.csv", n * minutes_per_day)]
        for n in range(RETAINED_VERSIONS + 2)
    ]
    results = apply_batches_with_replay(job, *daily_batches)
    next(results)
    root = Path(warehouse.root.removeprefix("file:"))
    (first_day_file,) = warehouse.read("landing_outcomes").inputFiles()
    Path(first_day_file.removeprefix("file:")).write_text("unreadable on purpose")
    assert [df.count() for df in results] == list(range(1, RETAINED_VERSIONS + 2))
    assert len(list(root.glob(f"{job.table}/*/_SUCCESS"))) == RETAINED_VERSIONS


def test_streamed_table_preserves_extra_columns(warehouse):
    (result_df,) = apply_batches_with_replay(
        ApplicationStream(warehouse),
        [make_landing(1, "activity_year,lien-status\n2022,1\n")],
    )
    assert [row.further_columns for row in result_df.collect()] == [
        {"lien_status": "1"}
    ]


def test_tract_is_added_to_mart_then_removed_when_file_is_restated(untidy, warehouse):
    results = apply_batches_with_replay(
        DenialStream(warehouse, untidy.lookup),
        [make_landing(1, make_csv_body([make_application()] * 6), "a.csv")],
        [make_landing(2, make_csv_body([make_denied_application()] * 4), "b.csv")],
        [make_landing(3, make_csv_body([make_application()] * 5), "a.csv")],
    )
    mart_snapshots = [
        to_sorted_tuples(df.select("total_applications", "denial_rate"))
        for df in results
    ]
    assert mart_snapshots == [[], [(10, 0.4)], []]


def test_alert_fires_after_an_hour_and_is_retracted_by_late_arriving_retry(warehouse):
    job = DownloadAlerts(warehouse)
    results = apply_batches_with_replay(
        job,
        [
            make_landing(1, None, "a.csv", 30),
            make_landing(2, "", "b.csv", 30),
            make_landing(3, HEADER, "b.csv", 29),
        ],
        [make_landing(4, HEADER, "b.csv", 90.001), make_landing(5, None, "c.csv", 90)],
        [make_landing(6, HEADER, "a.csv", 90)],
    )
    alerts = [sorted(row.extract_id for row in df.collect()) for df in results]
    assert alerts == [[], [1, 2], [2]]
    assert to_sorted_tuples(job.close().select("extract_id")) == [(2,), (5,)]


def test_lost_checkpoint_raises_instead_of_skipping_data(spark, warehouse):
    job = LandingMonitor(warehouse)
    batch_df = job.prepare(make_df(spark, job.source, [make_landing(1, HEADER)]))
    job.apply_batch(batch_df, 4)
    with pytest.raises(RuntimeError, match="ahead"):
        job.apply_batch(batch_df, 0)
