"""Store token ids as Parquet list columns, with a layout optimized for selective reads.

A token directory contains two tables:

- ``tokens``: one file per shard, range-partitioned and sorted by ``doc_id``. Each row holds a
  document's ``ids``, their count ``n_tokens`` and their ``offset`` within the shard. Metadata is
  stored in separate columns, and row-group statistics and page indexes on ``doc_id`` and
  ``offset`` let predicate pushdown narrow a scan to a few small pages.
- ``shards``: the start offset of each shard in the global token stream. It is written last, so a
  directory without it is incomplete and cannot be read.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractwise.llm.batches import to_list_array, map_text_batches
from tractwise.llm.corpus import select_texts
from tractwise.llm.tokenizing import ChunkedTokenizer
from tractwise.operators.joins import broadcast_if_small
from tractwise.operators.reshaping import get_shuffle_partitions

_TOKENS_SCHEMA = "doc_id bigint, offset bigint, n_tokens bigint, ids array<int>"
_SHARDS_SCHEMA = "shard int, shard_start bigint, shard_tokens bigint"
_CHUNKS_PER_CALL = 512


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet storage settings for token ids.

    A page of ``page_documents`` rows is the smallest unit a reader decodes. Parquet skips
    dictionary encoding for a row group if it would not make the first page smaller.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 << 20
    page_documents: int = 128
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return the Spark Parquet writer options for this layout."""
        version = {"dictionary": "PARQUET_1_0", "delta": "PARQUET_2_0"}[self.encoding]
        return {
            "compression": self.compression,
            "parquet.writer.version": version,
            "parquet.enable.dictionary": self.encoding == "dictionary",
            # Fits a million distinct ids, so that no vocabulary overflows the dictionary page.
            "parquet.dictionary.page.size": 4 << 20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.row.count.limit": self.page_documents,
            # Rows can be very large, so check the page size far more often than the default.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_documents,
        }


class TokenIdEncoder(ChunkedTokenizer):
    """Encodes texts as int32 token ids."""

    def translate(self, chunks: list[str]) -> list[bytes]:
        is_word_mode = self.splitting == "words"
        words = {
            chunk for chunk in chunks if is_word_mode and chunk.lstrip(" \n").isalpha()
        }
        non_words = [chunk for chunk in chunks if chunk not in words]
        encoded = {}
        for group, encode in (
            (list(words), self._encode_together),
            (non_words, self._encode_apart),
        ):
            for batch_start in range(0, len(group), _CHUNKS_PER_CALL):
                batch = group[batch_start : batch_start + _CHUNKS_PER_CALL]
                ids, end_offsets = encode(batch)
                data, offsets = ids.tobytes(), [0, *(4 * end_offsets).tolist()]
                encoded.update(
                    zip(batch, [data[start:end] for start, end in pairwise(offsets)])
                )
        return [encoded[chunk] for chunk in chunks]

    def _encode_apart(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode each chunk separately and return the token ids and each chunk's end offset."""
        encoding = self.tokenizer.encode(
            chunks, is_pretokenized=True, add_special_tokens=False
        )
        end_offsets = np.searchsorted(
            encoding.word_ids, np.arange(len(chunks)), side="right"
        )
        return np.array(encoding.ids, np.int32), end_offsets

    def _encode_together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words as one string and split the ids at end-of-word tokens.

        Equivalent to ``_encode_apart`` at half the cost. Every word has at least one end-of-word
        token, so the split is correct if the counts match; otherwise use ``_encode_apart``.
        """
        (encoding,) = self.tokenizer.encode_batch_fast(
            [" ".join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.int32)
        end_offsets = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            (ids, end_offsets)
            if len(end_offsets) == len(words)
            else self._encode_apart(words)
        )

    @cached_property
    def _ends_word(self) -> np.ndarray:
        vocabulary = self.tokenizer.get_vocab()
        is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix := getattr(self.tokenizer.model, "end_of_word_suffix", None):
            is_word_end[
                [i for token, i in vocabulary.items() if token.endswith(suffix)]
            ] = True
        return is_word_end


def write_token_files(
    documents: DataFrame,
    directory: str,
    tokenizer_file: str,
    eos_token_id: int,
    layout: TokenFileLayout = TokenFileLayout(),
    shards: int | None = None,
) -> None:
    """Encode each document with a ``tokenizers`` file, append ``eos_token_id`` and write the ids.

    No other special tokens are added and nothing is truncated, so a null or empty text yields only
    ``eos_token_id``; see ``corpus`` for other edge cases. ``shards`` defaults to the number of
    shuffle partitions. Fails without overwriting if ``directory`` already contains token files.
    """
    texts = select_texts(documents)
    spark = texts.sparkSession
    encoder = TokenIdEncoder(tokenizer_file).broadcast(spark)
    token_count = 0

    # Each task gets its own copy of this closure, so token_count starts at 0 in every shard.
    def encode_batch(batch: pa.RecordBatch) -> dict:
        nonlocal token_count
        data, byte_offsets = encoder.value.apply(batch["text"])
        ids = np.insert(data.view(np.int32), byte_offsets[1:] // 4, eos_token_id)
        token_offsets = byte_offsets // 4 + np.arange(len(byte_offsets))
        start_offsets, token_count = token_count + token_offsets[
            :-1
        ], token_count + len(ids)
        return {
            "doc_id": batch["doc_id"],
            "offset": start_offsets,
            "n_tokens": np.diff(token_offsets),
            "ids": to_list_array(ids, token_offsets),
        }

    sharded = texts.repartitionByRange(
        shards or get_shuffle_partitions(texts), "doc_id"
    )
    tokens = map_text_batches(
        sharded.sortWithinPartitions("doc_id"), encode_batch, _TOKENS_SCHEMA
    )
    writer = tokens.withColumn("shard", F.spark_partition_id()).write
    writer.options(**layout.writer_options()).parquet(f"{directory}/tokens")

    shard_sizes = (
        _read_tokens(spark, directory)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("shard_tokens"))
    )
    shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - F.col(
        "shard_tokens"
    )
    shard_sizes.withColumn("shard_start", shard_start).write.parquet(
        f"{directory}/shards"
    )


def read_token_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read one row per document with ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` skip row groups and pages, and ``ids`` is only read if it is selected.
    """
    return _with_global_offsets(
        _read_tokens(spark, directory), _read_shards(spark, directory)
    )


def read_token_range(
    spark: SparkSession, directory: str, start: int, end: int
) -> DataFrame:
    """Like ``read_token_files``, but sliced to the global token offsets in ``[start, end)``."""
    shard_start = F.col("shard_start")
    shard_size = F.col("shard_tokens")
    shards = _read_shards(spark, directory).filter(
        (shard_start < end) & (shard_start + shard_size > start)
    )
    min_shard, max_shard, last_start = shards.agg(
        F.min("shard"), F.max("shard"), F.max(shard_start)
    ).first()
    shard = F.col("shard")
    tokens = _read_tokens(spark, directory).filter(
        shard.between(min_shard, max_shard)
        & ((shard < max_shard) | (F.col("offset") < end - (last_start or 0)))
    )
    slice_start = F.greatest("start", F.lit(start))
    length = F.least(F.col("start") + F.col("n_tokens"), F.lit(end)) - slice_start
    ids = F.slice(
        "ids", (slice_start - F.col("start") + 1).cast("int"), length.cast("int")
    )
    return (
        _with_global_offsets(tokens, shards)
        .filter(length > 0)
        .select(
            "doc_id",
            slice_start.alias("start"),
            length.alias("n_tokens"),
            ids.alias("ids"),
        )
    )


def _read_tokens(spark: SparkSession, directory: str) -> DataFrame:
    return spark.read.schema(f"{_TOKENS_SCHEMA}, shard int").parquet(
        f"{directory}/tokens"
    )


def _read_shards(spark: SparkSession, directory: str) -> DataFrame:
    return spark.read.schema(_SHARDS_SCHEMA).parquet(f"{directory}/shards")


def _with_global_offsets(tokens: DataFrame, shards: DataFrame) -> DataFrame:
    start = (F.col("shard_start") + F.col("offset")).alias("start")
    joined = tokens.join(broadcast_if_small(shards), "shard")
    return joined.select("doc_id", start, "n_tokens", "ids")
