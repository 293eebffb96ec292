"""Atomic publishing of versioned outputs.

Output is staged in a new directory and committed by writing a small numbered release record. A run
that fails before the commit publishes nothing. Readers of the previous version are unaffected,
because no files are overwritten or deleted.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tractwise.sources import filesystem


@dataclass(frozen=True)
class ReleaseStore:
    """Version history of one output. Supports only one writer at a time."""

    spark: SparkSession
    root: str

    def new_folder(self) -> str:
        """Return a unique directory path for the next version's files."""
        return f"{self.root}/{uuid.uuid4().hex}"

    def latest_number(self) -> int:
        """Return the current version number, or 0 if nothing has been published."""
        names = filesystem.list_names(self.spark, f"{self.root}/_releases")
        versions = [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]
        return max(versions, default=0)

    def record(self, version_number: int) -> dict:
        """Return the release record for a version."""
        return filesystem.read_json(self.spark, self._record_path(version_number))

    def current(self) -> dict:
        """Return the latest release record."""
        version_number = self.latest_number()
        if not version_number:
            raise FileNotFoundError(f"nothing has been published in {self.root}")
        return self.record(version_number)

    def publish(self, record: dict) -> int:
        """Commit a release record as the current version and return its version number."""
        version_number = self.latest_number() + 1
        filesystem.create_json(self.spark, self._record_path(version_number), record)
        return version_number

    def _record_path(self, version_number: int) -> str:
        return f"{self.root}/_releases/{version_number:08d}.json"
