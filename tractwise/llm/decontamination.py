"""Detect benchmark contamination in a training corpus by winnowing, using only Spark built-ins.

See Schleimer, Wilkerson and Aiken (2003), "Winnowing: local algorithms for document
fingerprinting". The minimum k-gram hash in each sequence of ``window`` words is selected as a
fingerprint. Identical sequences select the same fingerprint, so joining documents to benchmark
items on it finds every shared sequence of that length. Each candidate match is then extended in
both directions by comparing the actual words, which also eliminates hash collisions.
"""

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.functions.numbers import bit_length
from tractwise.llm.corpus import (
    sliding_reduce,
    checkpoint_result,
    join_texts_sparse,
    select_texts,
)
from tractwise.operators.joins import join_lookup
from tractwise.sources.scratch import materialize, materialize_with_metrics

# Matches anything except non-alphanumeric ASCII characters. Listing them individually compiles
# the pattern to a table lookup, which is several times faster than character ranges.
_WORD_PATTERN = "[^{}]+".format(
    "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
)
_LOW_32_BITS_MASK = 0xFFFFFFFF
# Approximate size of a fingerprint with its context words, relative to the fingerprint alone.
_CONTEXT_WEIGHT = 20


@checkpoint_result
def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    gram_words: int = 7,
    min_percent: int = 5,
    broadcast_fingerprints: int = 2_000_000,
) -> DataFrame:
    """Find the spans of each document that match ``window`` consecutive words of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. Matching ignores ASCII case and punctuation. An item
    shorter than ``window`` must match in full, and an empty item matches nothing. Rows that share
    an ``item_id`` are all reported under that id; a null ``item_id`` still matches but is omitted
    from ``item_ids``. Null text is treated as empty, and long texts are never truncated. See
    ``corpus`` for other edge cases.

    ``gram_words`` trades off fingerprint count against false positives. A benchmark with more than
    ``broadcast_fingerprints`` fingerprints is shuffled instead of broadcast. Neither parameter
    affects the result.

    Returns one row per document with ``n_words``, ``n_hit``, the matched ``spans`` (word positions,
    end exclusive), the sorted ``item_ids``, and ``contaminated``, which is true when at least one
    word matches and the matches cover at least ``min_percent`` percent of the document's words.
    """
    texts_df = select_texts(documents)
    anchors_df, window_sizes = _build_benchmark_anchors(benchmark, window, gram_words)
    prefiltered_df = materialize(
        _prefilter_by_fingerprint(
            texts_df, anchors_df, window_sizes, gram_words, broadcast_fingerprints
        )
    )

    candidates_df = prefiltered_df.filter(F.size("prints") > 0).select(
        "doc_id", "prints"
    )
    doc_context_df = _with_words(join_texts_sparse(texts_df, candidates_df)).select(
        "doc_id", _explode_with_context(window)
    )
    item_context_df = anchors_df.selectExpr(
        "fingerprint",
        "item_id",
        "needed",
        "before as item_before",
        "onward as item_onward",
    ).distinct()
    broadcast_limit = broadcast_fingerprints // _CONTEXT_WEIGHT
    extended_df = join_lookup(
        doc_context_df,
        item_context_df,
        ["fingerprint"],
        ["doc_id"],
        max_rows=broadcast_limit,
    ).select(
        "doc_id",
        "item_id",
        "needed",
        (F.col("position") - _common_prefix_length("before", "item_before")).alias(
            "start"
        ),
        (F.col("position") + _common_prefix_length("onward", "item_onward")).alias(
            "end"
        ),
    )
    matches_df = (
        extended_df.filter(F.col("end") - F.col("start") >= F.col("needed"))
        .groupBy("doc_id")
        .agg(
            F.collect_set(F.struct("start", "end")).alias("runs"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("bigint")
    return prefiltered_df.join(
        _merge_overlapping_runs(matches_df), "doc_id", "left"
    ).select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def _build_benchmark_anchors(
    benchmark: DataFrame, window: int, gram_words: int
) -> tuple[DataFrame, list[int]]:
    """Return the benchmark fingerprints with their context words, and the window sizes used.

    An item shorter than ``window`` uses its length rounded down to a power of two, so documents
    need only a few fingerprint sets regardless of how many distinct item lengths there are.
    """
    min_match_length = F.least(F.size("words"), F.lit(window))
    power_of_two = F.pow(2, bit_length(min_match_length) - 1).cast("int")
    items_df, metrics = materialize_with_metrics(
        _with_words(benchmark.select("item_id", "text"))
        .filter(F.size("words") > 0)
        .withColumn("needed", min_match_length)
        .withColumn(
            "guarantee",
            F.when(min_match_length == window, window).otherwise(power_of_two),
        ),
        guarantees=F.collect_set("guarantee"),
    )
    window_sizes = sorted(metrics["guarantees"]) or [window]
    fingerprint_dfs = [
        _with_fingerprints(
            items_df.filter(F.col("guarantee") == window_size),
            [window_size],
            gram_words,
        )
        for window_size in window_sizes
    ]
    anchors_df = reduce(DataFrame.unionByName, fingerprint_dfs)
    return (
        materialize(
            anchors_df.select("item_id", "needed", _explode_with_context(window))
        ),
        window_sizes,
    )


def _prefilter_by_fingerprint(
    texts_df: DataFrame,
    anchors_df: DataFrame,
    window_sizes: list[int],
    gram_words: int,
    broadcast_limit: int,
) -> DataFrame:
    """Return each document's ``n_words`` and the fingerprints (``prints``) found in the benchmark."""
    fingerprints_df = _with_fingerprints(
        _with_words(texts_df), window_sizes, gram_words
    ).select("doc_id", "n_words", F.posexplode_outer("prints").alias("number", "print"))
    lookup_df = anchors_df.select("fingerprint", F.lit(True).alias("known")).distinct()
    keyed_df = fingerprints_df.withColumn("fingerprint", F.col("print.fingerprint"))
    # Always keep each document's first row, so the same pass also yields every word count.
    return (
        join_lookup(
            keyed_df, lookup_df, ["fingerprint"], ["doc_id"], "left", broadcast_limit
        )
        .filter(F.col("known") | (F.coalesce("number", F.lit(0)) == 0))
        .groupBy("doc_id", "n_words")
        .agg(F.collect_list(F.when(F.col("known"), F.col("print"))).alias("prints"))
    )


def _with_words(df: DataFrame) -> DataFrame:
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return df.withColumn(
        "words", F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)
    ).drop("text")


def _with_fingerprints(
    df: DataFrame, window_sizes: list[int], gram_words: int
) -> DataFrame:
    """Add ``n_words`` and ``prints``, which has a fingerprint for every window of each given size."""
    output_columns = [*df.columns, "n_words", "prints"]
    df = df.withColumns(
        {
            "n_words": F.size("words").cast("bigint"),
            "hashes": F.transform("words", lambda word: F.xxhash64(word)),
            "prints": F.array().cast(
                "array<struct<position: int, fingerprint: bigint>>"
            ),
        }
    )

    def unpack_fingerprint(packed_hash: Column) -> Column:
        position = packed_hash.bitwiseAND(_LOW_32_BITS_MASK).cast("int")
        return F.struct(
            position.alias("position"), F.col("grams")[position].alias("fingerprint")
        )

    for window_size in window_sizes:
        gram_size = min(gram_words, window_size)
        # Pack the position into the low bits so that the minimum hash also gives its position.
        packed_hashes = F.transform(
            "grams", lambda gram, i: gram.bitwiseAND(~_LOW_32_BITS_MASK) + i
        )
        min_hashes = F.array_distinct(
            sliding_reduce(packed_hashes, window_size - gram_size + 1, F.least)
        )
        df = df.withColumn(
            "grams", sliding_reduce("hashes", gram_size, F.xxhash64)
        ).withColumn(
            "prints", F.concat("prints", F.transform(min_hashes, unpack_fingerprint))
        )
    return df.select(*output_columns)


def _explode_with_context(window: int) -> Column:
    """Explode ``prints`` into rows with the context words ``before`` (reversed) and ``onward``."""

    def slice_words(first: Column, last: Column) -> Column:
        return F.transform(F.sequence(first, last), lambda i: F.get("words", i))

    def add_context(entry: Column) -> Column:
        pos = entry["position"]
        left_context = slice_words(pos - 1, pos - window)
        right_context = slice_words(pos, pos + window - 1)
        return entry.withField("before", left_context).withField(
            "onward", right_context
        )

    return F.inline(F.transform("prints", add_context))


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Return the common prefix length of two equal-length word arrays. Nulls never match."""
    is_equal = F.zip_with(
        left_col, right_col, lambda a, b: F.coalesce(a == b, F.lit(False))
    )
    return (F.array_position(F.array_append(is_equal, False), False) - 1).cast("int")


def _merge_overlapping_runs(matches_df: DataFrame) -> DataFrame:
    """Merge overlapping ``runs`` into disjoint ``spans`` and count the words they cover."""
    positions = F.flatten(
        F.transform("runs", lambda run: F.sequence(run["start"], run["end"] - 1))
    )

    def find_boundaries(offset: int) -> Column:
        return F.filter(
            "hit", lambda pos, i: ~F.get("hit", i + offset).eqNullSafe(pos + offset)
        )

    spans = F.zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
    return matches_df.withColumn(
        "hit", F.sort_array(F.array_distinct(positions))
    ).select("doc_id", "item_ids", F.size("hit").alias("n_hit"), spans.alias("spans"))
