"""Queries that run each operator with standard settings on a full table in a Parquet directory.

When an operator returns texts, spans or files, the query reports their digests instead, so two
runs can be compared without transferring the corpus.
"""

import zlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.llm.batches import lengths_to_offsets
from tractwise.llm.corpus import select_texts
from tractwise.llm.decontamination import find_contamination
from tractwise.llm.jaccard_join import jaccard_classes
from tractwise.llm.mixing import mix_to_targets
from tractwise.llm.quality_classifier import score_quality
from tractwise.llm.quality_rules import apply_quality_rules
from tractwise.llm.repeated_spans import remove_repeated_spans
from tractwise.llm.token_counts import count_tokens
from tractwise.llm.token_files import read_token_files, write_token_files
from tractwise.llm.tokenizing import tokenizer_path
from tractwise.sources.scratch import new_folder

COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
TRAINING_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matching item IDs."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of duplicate words removed per document and a digest of what remains."""
    deduplicated_df = remove_repeated_spans(read_table(spark, data_dir, "documents"))
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
        _array_size("spans").alias("n_spans"),
    )


def corpus_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a half-size corpus that is better balanced across sources, languages and topics."""
    return mix_to_targets(read_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    documents = read_table(spark, data_dir, "documents")
    return count_tokens(documents, tokenizer_path(COUNTING_TOKENIZER)).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        "n_pretokens",
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files to a new directory and return each document's offset and checksum."""
    return export_tokens(read_table(spark, data_dir, "documents"), new_folder(spark))


def export_tokens(documents: DataFrame, output_dir: str) -> DataFrame:
    """Write token files, then read back each document's offset and the CRC-32 of its token IDs."""

    def compute_checksums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"].flatten().to_numpy().astype("<i4", copy=False)
            offsets = lengths_to_offsets(batch["ids"].value_lengths().to_numpy())
            checksums = pa.array(
                [zlib.crc32(ids[a:b]) for a, b in pairwise(offsets)], pa.int64()
            )
            yield batch.drop_columns("ids").append_column("ids_crc32", checksums)

    write_token_files(
        documents, output_dir, tokenizer_path(TRAINING_TOKENIZER), EOS_TOKEN_ID
    )
    return read_token_files(documents.sparkSession, output_dir).mapInArrow(
        compute_checksums,
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier's score and predicted label for each document."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return classify_with_holdout(documents, labels)


def classify_with_holdout(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents, holding out a deterministic third of the labels for evaluation."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    return score_quality(documents, labels.filter(~held_out)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to, and its number of links."""
    return jaccard_classes(read_table(spark, data_dir, "documents"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the combined quality rules."""
    return apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality_probability",
        "votes",
    )


def _array_size(array: Column | str) -> Column:
    return F.size(array).cast("bigint")
