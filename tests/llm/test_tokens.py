"""Test token counts and token files against the reference tokenizer run on each full text."""

import json
import random
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    random_sentences,
)
from tractwise.llm import queries, token_files
from tractwise.llm.token_counts import count_tokens
from tractwise.llm.tokenizing import tokenizer_path

TOKENIZER_FILES = [
    tokenizer_path(name)
    for name in (queries.COUNTING_TOKENIZER, queries.TRAINING_TOKENIZER)
]
FRAGMENTS = [
    *"aAsStT19'.,<|>_=é日Σİ🙂̸́ \u0085 　᠎\x1f\x00\x7f\t\r\v",
    *[" ", "\n"] * 6,
    *["'re", "'ll", "word", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"],
]


def random_fragment_texts(count: int) -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(count)]


def reference_encode(tokenizer_file: str, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


TEXTS = [
    *EDGE_CASE_TEXTS,
    *random_fragment_texts(300),
    random_sentences(0, 3000),
    "x" * 5000,
]


@pytest.mark.parametrize("prefix_space", [False, True])
@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_chunked_encoding_matches_reference_token_ids(file, prefix_space, tmp_path):
    config = json.loads(Path(file).read_text("utf-8"))
    if prefix_space:
        pre_tokenizer = {
            "type": "ByteLevel",
            "add_prefix_space": True,
            "trim_offsets": True,
        }
        config["pre_tokenizer"] = pre_tokenizer
    config_path = tmp_path / "tokenizer.json"
    config_path.write_text(json.dumps(config))

    texts = random_fragment_texts(10_000)
    encoder = token_files.TokenIdEncoder(str(config_path), memory_bytes=200_000)
    ids = []
    for batch_start in range(0, len(texts), 500):
        data, offsets = encoder.apply(pa.array(texts[batch_start : batch_start + 500]))
        ids += [
            data[start:end].view(np.int32).tolist() for start, end in pairwise(offsets)
        ]
    assert ids == reference_encode(str(config_path), texts)


@pytest.mark.parametrize(
    "file, broadcast",
    [(TOKENIZER_FILES[0], 10**6), (TOKENIZER_FILES[0], 0), (TOKENIZER_FILES[1], 30)],
)
def test_token_counts_are_exact_for_any_broadcast_limit(spark, file, broadcast):
    counts = collect_sorted_by_id(
        count_tokens(documents(spark, TEXTS), file, broadcast)
    )
    assert [row.n_tokens for row in counts] == list(
        map(len, reference_encode(file, TEXTS))
    )
    assert [row.n_bytes for row in counts] == [
        len((text or "").encode()) for text in TEXTS
    ]


@pytest.mark.parametrize(
    "encoding, stored_as",
    [("dictionary", "PLAIN_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_files_round_trip_in_order_with_requested_layout(
    spark, tmp_path, encoding, stored_as
):
    layout = token_files.TokenFileLayout(
        encoding, row_group_bytes=2000, page_documents=8
    )
    # Parquet only keeps dictionary encoding if the token IDs repeat.
    texts = [text and text * 6 for text in TEXTS]
    token_files.write_token_files(
        documents(spark, texts), str(tmp_path), TOKENIZER_FILES[1], 1, layout, 3
    )

    expected = [[*ids, 1] for ids in reference_encode(TOKENIZER_FILES[1], texts)]
    rows = collect_sorted_by_id(token_files.read_token_files(spark, str(tmp_path)))
    assert [row.ids for row in rows] == expected
    assert [row.start + row.n_tokens for row in rows] == list(
        accumulate(map(len, expected))
    )

    shards = [
        pq.ParquetFile(path) for path in sorted(tmp_path.glob("tokens/*.parquet"))
    ]
    doc_ids = [
        doc_id for shard in shards for doc_id in shard.read()["doc_id"].to_pylist()
    ]
    assert len(shards) == 3 and doc_ids == list(range(len(TEXTS)))
    for shard in shards:
        row_groups = [shard.metadata.row_group(i) for i in range(shard.num_row_groups)]
        columns = [
            group.column(shard.schema_arrow.names.index("ids")) for group in row_groups
        ]
        assert len(row_groups) > 1 and stored_as in columns[0].encodings
        assert all(column.has_offset_index for column in columns)
        assert all(group.column(0).has_column_index for group in row_groups)


def test_token_files_support_range_reads_and_pushdown_and_reject_overwrite(
    spark, tmp_path, capsys
):
    output_dir = str(tmp_path)
    corpus_df = documents(spark, TEXTS)
    token_files.write_token_files(
        corpus_df, output_dir, TOKENIZER_FILES[0], 50256, shards=4
    )
    all_tokens = [
        token
        for ids in reference_encode(TOKENIZER_FILES[0], TEXTS)
        for token in [*ids, 50256]
    ]
    for start, end in [
        (0, 1),
        (7, 4000),
        (len(all_tokens) - 3, 10**9),
        (10**9, 10**9 + 1),
    ]:
        rows = collect_sorted_by_id(
            token_files.read_token_range(spark, output_dir, start, end)
        )
        assert [token for row in rows for token in row.ids] == all_tokens[start:end]

    token_files.read_token_files(spark, output_dir).filter("doc_id = 5").drop(
        "ids"
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,5)" in plan and "ids:array" not in plan
    with pytest.raises(AnalysisException, match="already exists"):
        token_files.write_token_files(corpus_df, output_dir, TOKENIZER_FILES[0], 50256)


def test_token_queries_match_reference_on_sample_documents(sample, sample_texts):
    texts = [text for _, text in sorted(sample_texts.items())]
    counts = collect_sorted_by_id(
        queries.document_token_counts(sample.spark, sample.folder)
    )
    expected_counts = map(len, reference_encode(TOKENIZER_FILES[0], texts))
    assert [(row.n_tokens, row.over_limit) for row in counts] == [
        (n, n > 1024) for n in expected_counts
    ]

    encoded = [
        np.array([*ids, 1], "<u4")
        for ids in reference_encode(TOKENIZER_FILES[1], texts)
    ]
    offsets = accumulate(map(len, encoded), initial=0)
    expected = [
        (start, len(ids), zlib.crc32(ids)) for start, ids in zip(offsets, encoded)
    ]
    index = collect_sorted_by_id(queries.token_file_index(sample.spark, sample.folder))
    assert [row[1:] for row in index] == expected
