"""Exact substring deduplication of long passages using a compacted de Bruijn graph.

Every n-gram of ``window`` words is an edge of the graph. An edge that occurs more than once is
repeated, and the words it covers are removed. There are four steps:

1. Edges whose minimizer is unique in the corpus cannot be repeated (Roberts et al., 2004). This
   prunes most of the text using a twelfth of the rows. The rest forms the *candidate passages*.
2. Their edges are counted. An edge is nonbranching if all its occurrences have the same neighbours.
3. The branching edges are joined back to their source positions. The edges between two of them
   form a nonbranching path, which every occurrence follows from end to end.
4. The occurrences of each path are verified with a SHA-256 digest of their words, so 64-bit hash
   collisions, which are inevitable among trillions of edges, never cause false positives.

Only counts, minima and maxima are aggregated per edge or path, regardless of its frequency.
"""

import hashlib
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.llm.batches import (
    WordBatch,
    to_list_array,
    map_text_batches,
    combine_hashes,
    reduce_windows,
    runs,
)
from tractwise.llm.corpus import join_texts, checkpoint_result, select_texts
from tractwise.operators.joins import ROWS_PER_SALT, salted_join_summary
from tractwise.sources.scratch import materialize, materialize_with_metrics

_PASSAGE_KEYS = ["doc_id", "offset"]
_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_PATHS_SCHEMA = (
    "doc_id bigint, offset int, start int, end int,"
    " path bigint, digest_high bigint, digest_low bigint"
)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def remove_repeated_spans(
    documents: DataFrame, window: int = 35, hash_bits: int = 64
) -> DataFrame:
    """Remove every word covered by an n-gram of ``window`` words that occurs more than once.

    Duplicates within a document count too, and all occurrences are removed, so every copy of a
    long text ends up empty. Words are compared without normalisation. Nothing is removed from null
    or blank texts or those shorter than ``window``, and long texts are never truncated. See
    ``corpus`` for other edge cases. Lowering ``hash_bits`` improves compression of the edge shuffle
    but makes more paths fail verification; it does not change the result.

    Returns each document's ``n_words``, ``n_removed``, removed ``spans`` (word positions, end
    exclusive) and remaining ``text``, with whitespace preserved.
    """
    if window < 2 or not 0 < hash_bits <= 64:
        raise ValueError("window must be at least 2, and hash_bits between 1 and 64")
    texts_df = select_texts(documents)
    return map_text_batches(
        join_texts(texts_df, _find_repeated_spans(texts_df, window, hash_bits), "left"),
        _remove_spans,
        "doc_id bigint, n_words bigint, n_removed bigint,"
        " spans array<struct<start: bigint, end: bigint>>, text string",
    )


@checkpoint_result
def _find_repeated_spans(texts_df: DataFrame, window: int, hash_bits: int) -> DataFrame:
    """Return the verified repeated ``spans`` of each document that has any. Spans may overlap."""
    passages_df = materialize(_find_candidate_passages(texts_df, window))
    trace_batch = partial(_trace_paths, window=window, bits=hash_bits)

    def split_into_paths(boundaries_df: DataFrame, how: str) -> DataFrame:
        passage_boundaries_df = boundaries_df.groupBy(*_PASSAGE_KEYS).agg(
            F.collect_list(F.struct("position", "repeated")).alias("marks")
        )
        joined_df = passages_df.join(
            passage_boundaries_df.hint("shuffle_hash"), _PASSAGE_KEYS, how
        )
        return materialize(map_text_batches(joined_df, trace_batch, _PATHS_SCHEMA))

    paths_df = split_into_paths(
        _find_path_boundaries(passages_df, window, hash_bits), "left"
    )
    digest_mismatches = [
        F.min(col_name) != F.max(col_name) for col_name in _DIGEST_COLUMNS
    ]
    path_summary_df, metrics = materialize_with_metrics(
        paths_df.groupBy("path")
        .agg(
            F.count("*").alias("occurrences"),
            (digest_mismatches[0] | digest_mismatches[1]).alias("refuted"),
        )
        .filter(F.col("refuted") | (F.col("occurrences") > ROWS_PER_SALT)),
        paths=F.count_if("refuted"),
    )
    if metrics["paths"]:
        flagged_paths_df = materialize(
            salted_join_summary(
                paths_df, path_summary_df, ["path"], "occurrences", _PASSAGE_KEYS
            )
        )
        # A path that fails verification may still contain true duplicates, so verify each edge.
        unverified_df = flagged_paths_df.filter("refuted").select(
            *_PASSAGE_KEYS,
            F.explode(F.sequence("start", F.col("end") - window)).alias("start")
        )
        boundaries_df = unverified_df.selectExpr(
            *_PASSAGE_KEYS, "start - offset as position", "true as repeated"
        )
        edges_df = split_into_paths(boundaries_df, "inner").join(
            unverified_df, [*_PASSAGE_KEYS, "start"], "left_semi"
        )
        duplicate_digests_df = (
            edges_df.groupBy(*_DIGEST_COLUMNS).count().filter(F.col("count") > 1)
        )
        verified_df = salted_join_summary(
            edges_df,
            duplicate_digests_df,
            _DIGEST_COLUMNS,
            "count",
            ["doc_id", "start"],
            "inner",
        )
        paths_df = flagged_paths_df.filter(F.col("refuted").isNull()).unionByName(
            verified_df, True
        )
    return paths_df.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )


def _find_candidate_passages(texts_df: DataFrame, window: int) -> DataFrame:
    """Return ``text`` and word ``offset`` for each maximal run of edges with repeated minimizers."""
    minimizer_runs_df = map_text_batches(
        texts_df,
        partial(_compute_minimizer_runs, window=window),
        "minimizer bigint, doc_id bigint, start int, end int",
    )
    unique_spans_df = (
        minimizer_runs_df.groupBy("minimizer")
        .agg(
            F.count("*").alias("uses"),
            *[F.min(c).alias(c) for c in ("doc_id", "start", "end")]
        )
        .filter(F.col("uses") == 1)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )
    return map_text_batches(
        join_texts(texts_df, unique_spans_df, "left"),
        partial(_extract_candidate_passages, window=window),
        "doc_id bigint, offset int, text string",
    )


def _find_path_boundaries(passages_df: DataFrame, window: int, bits: int) -> DataFrame:
    """Return the source position of every edge that branches or is not ``repeated``."""
    edges_df = map_text_batches(
        passages_df,
        partial(_extract_edges, window=window, bits=bits),
        "edge bigint, neighbours bigint, doc_id bigint, offset int, position int",
    )
    occurrences = F.count("*")
    is_boundary = (occurrences == 1) | (F.min("neighbours") != F.max("neighbours"))
    # Keep frequent edges in the summary even inside a path, so the join can salt these hot keys.
    edge_summary_df = (
        edges_df.groupBy("edge")
        .agg(occurrences.alias("uses"), is_boundary.alias("ends_path"))
        .filter(F.col("ends_path") | (F.col("uses") > ROWS_PER_SALT))
    )
    joined_df = salted_join_summary(
        edges_df, edge_summary_df, ["edge"], "uses", ["doc_id", "position"], "inner"
    )
    return joined_df.filter("ends_path").selectExpr(
        *_PASSAGE_KEYS, "position", "uses > 1 as repeated"
    )


def _compute_minimizer_runs(batch: pa.RecordBatch, window: int) -> dict:
    """Return one row per run of consecutive edges that share the same minimizer position."""
    words = WordBatch(batch["text"])
    ngram_size = window // 3 + 1
    ngram_hashes = reduce_windows(words.hashes(), ngram_size)
    # Break ties by position, so that two identical edges in periodic text never share a run.
    sort_keys = (ngram_hashes & ~_LOW_32_BITS_MASK) | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    edge_starts = np.flatnonzero(words.starts_window(window))
    min_keys = reduce_windows(sort_keys, window - ngram_size + 1, np.minimum)[
        edge_starts
    ]
    minimizer_idx = (min_keys & _LOW_32_BITS_MASK).astype(np.int64)
    is_run_start = np.diff(minimizer_idx, prepend=-1) != 0
    is_run_end = np.diff(minimizer_idx, append=-1) != 0
    return {
        "minimizer": ngram_hashes[minimizer_idx[is_run_start]].view(np.int64),
        "doc_id": batch["doc_id"].take(words.owner[edge_starts[is_run_start]]),
        "start": words.position[edge_starts[is_run_start]],
        "end": words.position[edge_starts[is_run_end]] + 1,
    }


def _span_coverage_mask(words: WordBatch, spans: pa.ListArray) -> np.ndarray:
    """Return a boolean mask of the words covered by any of their text's spans."""
    base_offsets = np.repeat(
        words.bounds[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    start_counts, end_counts = (
        np.bincount(base_offsets + endpoints.to_numpy(), minlength=len(words.owner) + 1)
        for endpoints in spans.flatten().flatten()
    )
    return np.cumsum(start_counts - end_counts)[:-1] > 0


def _extract_candidate_passages(batch: pa.RecordBatch, window: int) -> dict:
    words = WordBatch(batch["text"])
    starts, ends = runs(
        words.starts_window(window) & ~_span_coverage_mask(words, batch["spans"])
    )
    return {
        "doc_id": batch["doc_id"].take(words.owner[starts]),
        "offset": words.position[starts],
        "text": list(map(words.passage, starts, ends + window - 1)),
    }


def _compute_edge_hashes(words: WordBatch, window: int, bits: int) -> np.ndarray:
    """Return the hash of the edge starting at each word, with 0 reserved for "no edge"."""
    hashes = reduce_windows(words.hashes(), window) >> np.uint64(64 - bits)
    return np.maximum(hashes, 1) * words.starts_window(window)


def _extract_edges(batch: pa.RecordBatch, window: int, bits: int) -> dict:
    words = WordBatch(batch["text"])
    hashes = _compute_edge_hashes(words, window, bits)
    edge_starts = np.flatnonzero(hashes)
    return {
        "edge": hashes[edge_starts].view(np.int64),
        "neighbours": combine_hashes(
            hashes[edge_starts - 1], hashes[edge_starts + 1]
        ).view(np.int64),
        **{name: batch[name].take(words.owner[edge_starts]) for name in _PASSAGE_KEYS},
        "position": words.position[edge_starts],
    }


def _trace_paths(batch: pa.RecordBatch, window: int, bits: int) -> dict:
    """Return one row per path occurrence: a run of interior edges or one repeated boundary edge."""
    words = WordBatch(batch["text"])
    hashes = _compute_edge_hashes(words, window, bits)
    positions, is_repeated = batch["marks"].flatten().flatten()
    boundary_counts = batch["marks"].value_lengths().fill_null(0).to_numpy()
    boundary_idx = np.repeat(words.bounds[:-1], boundary_counts) + positions.to_numpy()
    is_interior = hashes != 0
    is_interior[boundary_idx] = False
    branching_idx = boundary_idx[is_repeated.to_numpy(zero_copy_only=False)]
    starts, ends = runs(is_interior)
    starts, ends = (
        np.append(starts, branching_idx),
        np.append(ends, branching_idx + 1) + window - 1,
    )
    digests = b"".join(
        hashlib.sha256(b" ".join(passage.split())).digest()[:16]
        for passage in map(words.passage, starts.tolist(), ends.tolist())
    )
    key_columns = {
        name: batch[name].take(words.owner[starts]) for name in _PASSAGE_KEYS
    }
    span_starts = key_columns["offset"].to_numpy() + words.position[starts]
    return {
        **key_columns,
        "start": span_starts,
        "end": span_starts + ends - starts,
        "path": hashes[starts].view(np.int64),
        **dict(zip(_DIGEST_COLUMNS, np.frombuffer(digests, np.int64).reshape(-1, 2).T)),
    }


def _remove_spans(batch: pa.RecordBatch) -> dict:
    words = WordBatch(batch["text"])
    is_removed = _span_coverage_mask(words, batch["spans"])
    is_text_start = words.position == 0
    first_word_idx = np.flatnonzero(
        is_removed & (is_text_start | ~np.roll(is_removed, 1))
    )
    last_word_idx = np.flatnonzero(
        is_removed & np.roll(is_text_start | ~is_removed, -1)
    )
    span_offsets = np.searchsorted(first_word_idx, words.bounds)
    removed_byte_ranges = np.column_stack(
        [words.starts[first_word_idx], words.ends[last_word_idx]]
    )
    remaining_texts = []
    for (first_span, end_span), (text_start, text_end) in zip(
        pairwise(span_offsets), pairwise(words.text_offsets)
    ):
        cut_points = [
            text_start,
            *removed_byte_ranges[first_span:end_span].ravel(),
            text_end - 1,
        ]
        remaining_texts.append(
            b"".join(words.data[a:b] for a, b in zip(cut_points[::2], cut_points[1::2]))
        )
    spans = [words.position[first_word_idx], words.position[last_word_idx] + 1]
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "n_removed": np.bincount(words.owner[is_removed], minlength=batch.num_rows),
        "spans": to_list_array(
            pa.StructArray.from_arrays(spans, ["start", "end"]), span_offsets
        ),
        "text": remaining_texts,
    }
