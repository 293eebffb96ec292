"""Fault injection helpers that crash a job after it writes files but before it publishes them."""

from collections.abc import Callable
from unittest.mock import patch

from pyspark.errors import StreamingQueryException

from tractwise.sources import filesystem

_MESSAGE = "stopped by the test"


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the process running a job."""


def crash_before_publishing(table: str):
    """Return a context manager that crashes any attempt to publish a new version of the table."""
    return _crash_when(lambda path: f"/{table}/" in path)


def run_with_restarts(job: Callable):
    """Run a job to completion, crashing and restarting it once per table and stage it publishes.

    Returns the job's result and the number of crashes.
    """
    crashed_outputs = set()

    def is_first_attempt(path: str) -> bool:
        output_path = path.partition("/_releases/")[0]
        is_new = output_path not in crashed_outputs
        crashed_outputs.add(output_path)
        return is_new

    with _crash_when(is_first_attempt):
        while True:
            try:
                return job(), len(crashed_outputs)
            except (SimulatedCrash, StreamingQueryException) as error:
                if _MESSAGE not in str(error):
                    raise


def _crash_when(should_crash: Callable[[str], bool]):
    original_create_json = filesystem.create_json

    def create_json_or_crash(spark, path, value):
        if should_crash(path):
            raise SimulatedCrash(_MESSAGE)
        original_create_json(spark, path, value)

    return patch.object(filesystem, "create_json", create_json_or_crash)
