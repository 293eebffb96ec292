"""Test queries and pipeline stages on null and duplicate ids, column conflicts and empty tables."""

import shutil

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.building import make_arrow_table
from tests.comparing import to_sorted_tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, random_sentences
from tractwise.llm import queries
from tractwise.llm.corpus import deduplicate_documents
from tractwise.session import run_concurrently

# Input column names that collide with columns the operators create.
CONFLICTING_COLUMNS = "words row rank count topic n_words n_tokens score spans selected chosen_id key".split()
DOCUMENTS_SCHEMA = ", ".join(
    [
        "doc_id bigint, text string, lang string, source string",
        *(f"{n} int" for n in CONFLICTING_COLUMNS),
    ]
)
ROWS = [
    *[(doc_id, text, None, "web") for doc_id, text in enumerate(EDGE_CASE_TEXTS)],
    *[(20, random_sentences(0, 9), "en", None)] * 2,
    *[(21, text, "en", "web") for text in (None, "b wins", "a loses")],
    (-(2**63), random_sentences(1, 4000), "en", "books"),
    (None, "no id", "en", "web"),
]
DOC_IDS = sorted({row[0] for row in ROWS} - {None})
NATIVE_QUERIES = [
    queries.benchmark_contamination,
    queries.corpus_mixture,
    queries.rule_verdicts,
]


@pytest.fixture(scope="module")
def folders(tmp_path_factory) -> list[str]:
    """Return two directories: one with dirty tables and one with empty tables."""
    tables = {
        "documents": (DOCUMENTS_SCHEMA, ROWS),
        "benchmark": (
            "item_id bigint, text string, words int",
            [(None, None), (1, "two words")],
        ),
        "labels": (
            "doc_id bigint, quality int, label int",
            [(None, 0), (20, 1), (21, None)],
        ),
    }
    dirty_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    for name, (schema, rows) in tables.items():
        pq.write_table(make_arrow_table(schema, rows), dirty_dir / f"{name}.parquet")
        pq.write_table(make_arrow_table(schema, []), empty_dir / f"{name}.parquet")
    return [str(dirty_dir), str(empty_dir)]


def test_deduplication_keeps_max_text_per_id(spark, folders):
    docs = queries.read_table(spark, folders[0], "documents")
    deduplicated = deduplicate_documents(docs)
    assert deduplicated.dtypes == docs.dtypes and deduplicated.count() == len(DOC_IDS)
    assert to_sorted_tuples(deduplicated.filter("doc_id = 21").select("text")) == [
        ("b wins",)
    ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_returns_unmodified_rows_with_unique_ids(spark, folders, name, stage):
    def run_stage(folder: str):
        return stage(
            spark, queries.read_table(spark, folder, "documents"), folder
        ).toArrow()

    dirty_result, empty_result = run_concurrently(spark, run_stage, folders)
    output_ids = dirty_result["doc_id"].to_pylist()
    assert empty_result.num_rows == 0 and 0 < len(output_ids) == len(set(output_ids))
    if name != "token_files":
        assert set(to_sorted_tuples(dirty_result)) <= set(
            to_sorted_tuples(make_arrow_table(DOCUMENTS_SCHEMA, ROWS))
        )
    if name != "mixing":
        assert sorted(output_ids) == [
            i for i in DOC_IDS if (i, name) != (4, "decontamination")
        ]
