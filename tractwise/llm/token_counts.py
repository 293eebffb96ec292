"""Exact token counts without materialising each document's token IDs.

A tokenizer first splits a text into pre-tokens (roughly words), then splits each one into subwords
independently. A document's token count is therefore the sum of frequency times subword count over
its pre-tokens, and the expensive subword step runs only once per distinct pre-token in the corpus.
"""

import re
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.functions.numbers import bit_length
from tractwise.llm.batches import map_text_batches, unpack_strings
from tractwise.llm.corpus import checkpoint_result, select_texts
from tractwise.llm.tokenizing import ChunkedTokenizer
from tractwise.operators.joins import salted_join_summary
from tractwise.sources.scratch import materialize

# Terminator appended to each pre-token. This byte never occurs in valid UTF-8.
_END_MARKER = b"\xff"
_BROADCAST_PRETOKEN_BYTES = 32


class PretokenSplitter(ChunkedTokenizer):
    """Splits texts into pre-tokens, treating each literal special token as a single pre-token."""

    def translate(self, chunks: list[str]) -> list[bytes]:
        added_tokens = sorted(self.added_tokens, key=len, reverse=True)
        split_on_added_tokens = re.compile(
            f"({'|'.join(map(re.escape, added_tokens)) or '(?!)'})"
        ).split
        normalizer = self.tokenizer.normalizer
        pre_tokenize = self.tokenizer.pre_tokenizer.pre_tokenize_str
        normalize = normalizer.normalize_str if normalizer else str

        def encode_pretokens(chunk: str) -> bytes:
            pretokens = []
            for index, part in enumerate(split_on_added_tokens(chunk)):
                pretokens += (
                    [part]
                    if index % 2
                    else [pretoken for pretoken, _ in pre_tokenize(normalize(part))]
                )
            return b"".join([pretoken.encode() + _END_MARKER for pretoken in pretokens])

        return list(map(encode_pretokens, chunks))


@checkpoint_result
def count_tokens(
    documents: DataFrame, tokenizer_file: str, broadcast_pretokens: int = 400_000
) -> DataFrame:
    """Return ``n_bytes`` (UTF-8), ``n_pretokens`` and ``n_tokens`` for each document.

    ``n_tokens`` matches encoding the full text with the given ``tokenizers`` file, without adding
    special tokens, truncating or padding. A literal special token in the text counts as one token.
    Null and empty texts have counts of 0. See ``corpus`` for other edge cases.

    Up to ``broadcast_pretokens`` of the most frequent pre-tokens are broadcast to avoid a shuffle.
    """
    texts_df = select_texts(documents)
    splitter = PretokenSplitter(tokenizer_file).broadcast(texts_df.sparkSession)
    batch_vocab_df = map_text_batches(
        texts_df,
        partial(_compute_batch_vocabulary, splitter),
        "text string, holders bigint",
    )
    vocab_df = materialize(
        map_text_batches(
            batch_vocab_df.groupBy("text").agg(F.sum("holders").alias("holders")),
            partial(_count_subwords, splitter),
            "pretoken string, holders bigint, pieces bigint",
        )
    )
    is_common = (
        F.col("holders") >= _min_broadcast_doc_frequency(vocab_df, broadcast_pretokens)
    ) & (F.octet_length("pretoken") <= _BROADCAST_PRETOKEN_BYTES)
    common_vocab_df = F.broadcast(vocab_df.filter(is_common).drop("holders"))

    term_frequencies_df = map_text_batches(
        texts_df,
        partial(_compute_term_frequencies, splitter),
        "doc_id bigint, pretoken string, frequency bigint",
    )
    token_count = F.col("frequency") * F.col("pieces")
    # Pre-aggregate a document's common pre-tokens into one row, keyed by its ID to avoid skew.
    is_matched = F.col("pieces").isNotNull()
    partial_counts_df = (
        term_frequencies_df.join(common_vocab_df, "pretoken", "left")
        .groupBy(
            "doc_id",
            F.when(~is_matched, F.col("pretoken"))
            .otherwise(F.hex("doc_id"))
            .alias("pretoken"),
            is_matched.alias("summed"),
        )
        .agg(F.sum("frequency").alias("frequency"), F.sum(token_count).alias("tokens"))
    )
    rare_vocab_df = vocab_df.filter(~is_common)
    token_counts_df = (
        salted_join_summary(
            partial_counts_df, rare_vocab_df, ["pretoken"], "holders", ["doc_id"]
        )
        .groupBy("doc_id")
        .agg(
            F.sum("frequency").alias("n_pretokens"),
            F.sum(
                F.when(F.col("summed"), F.col("tokens")).otherwise(token_count)
            ).alias("n_tokens"),
        )
    )
    byte_counts_df = texts_df.select(
        "doc_id", F.octet_length("text").cast("bigint").alias("n_bytes")
    )
    return byte_counts_df.join(token_counts_df, "doc_id", "left").fillna(
        0, ["n_pretokens", "n_tokens"]
    )


def _min_broadcast_doc_frequency(vocab_df: DataFrame, limit: int) -> int:
    """Return the lowest power-of-two document frequency reached by at most ``limit`` pre-tokens."""
    histogram_df = vocab_df.groupBy(bit_length("holders").alias("bits")).count()
    cumulative_count = 0
    for bits, n_pretokens in sorted(histogram_df.collect(), reverse=True):
        cumulative_count += n_pretokens
        if cumulative_count > limit:
            return 1 << bits
    return 1


def _count_pretokens(splitter: Broadcast, texts: pa.Array) -> tuple:
    """Count the occurrences of each (text, pre-token) pair in a batch.

    Returns the distinct pre-tokens, then each pair's text index, pre-token index and frequency.
    """
    data, text_offsets = splitter.value.apply(texts)
    offsets = np.append(0, np.flatnonzero(data == _END_MARKER[0]) + 1)
    encoded = unpack_strings(data, offsets).dictionary_encode()
    text_idx = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(offsets, text_offsets))
    )
    pair_keys, frequencies = np.unique(
        text_idx << 32 | encoded.indices.to_numpy(), return_counts=True
    )
    pretokens = pc.binary_slice(encoded.dictionary, 0, -1).cast(pa.string())
    return pretokens, pair_keys >> 32, pair_keys & 0xFFFFFFFF, frequencies


def _compute_batch_vocabulary(splitter: Broadcast, batch: pa.RecordBatch) -> dict:
    pretokens, _, pretoken_idx, _ = _count_pretokens(splitter, batch["text"])
    return {"text": pretokens, "holders": np.bincount(pretoken_idx)}


def _compute_term_frequencies(splitter: Broadcast, batch: pa.RecordBatch) -> dict:
    pretokens, text_idx, pretoken_idx, frequencies = _count_pretokens(
        splitter, batch["text"]
    )
    return {
        "doc_id": batch["doc_id"].take(text_idx),
        "pretoken": pretokens.take(pretoken_idx),
        "frequency": frequencies,
    }


def _count_subwords(splitter: Broadcast, batch: pa.RecordBatch) -> dict:
    added_tokens = splitter.value.added_tokens
    tokenize = splitter.value.tokenizer.model.tokenize
    subword_counts = [
        1 if text in added_tokens else len(tokenize(text))
        for text in batch["text"].to_pylist()
    ]
    return {
        "pretoken": batch["text"],
        "holders": batch["holders"],
        "pieces": subword_counts,
    }
