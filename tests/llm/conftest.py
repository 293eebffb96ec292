"""Fixtures for the text operator tests."""

import pytest

from tractwise.llm import batches


@pytest.fixture(autouse=True)
def small_batches(monkeypatch):
    """Lower the batch size so even small tables produce several batches per task, as at scale."""
    monkeypatch.setattr(batches, "BATCH_BYTES", 2000)


@pytest.fixture(scope="session")
def sample_texts(sample) -> dict[int, str]:
    """Return the text of each sample document, keyed by id."""
    documents = sample.spark.read.parquet(sample.path("documents"))
    return dict(documents.select("doc_id", "text").collect())
