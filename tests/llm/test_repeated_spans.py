"""Check De Bruijn graph compaction against a brute-force count of every word n-gram."""

import random
from collections import Counter

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    random_words,
)
from tractwise.llm.repeated_spans import remove_repeated_spans


def assert_matches_brute_force(spark, texts, window: int, **options):
    tokenized = [(text or "").encode().split() for text in texts]
    doc_ngrams = [
        [tuple(w[pos : pos + window]) for pos in range(len(w) - window + 1)]
        for w in tokenized
    ]
    ngram_counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    result = remove_repeated_spans(documents(spark, texts), window, **options)
    for row, words, ngrams in zip(
        collect_sorted_by_id(result), tokenized, doc_ngrams, strict=True
    ):
        removed = {
            pos + i
            for pos, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(window)
        }
        assert [pos for span in row.spans for pos in range(*span)] == sorted(removed)
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert row.text.encode().split() == [
            w for pos, w in enumerate(words) if pos not in removed
        ]


def test_handles_boundary_length_nested_and_intra_document_repeats(spark):
    shared_words = random_words(0, 120)
    texts = [
        random_words(1, 50) + random_words(9, 34),
        random_words(9, 34) + random_words(2, 50),
        random_words(3, 5) + random_words(8, 35),
        random_words(8, 35),
        shared_words,
        shared_words,
        shared_words[40:90] + random_words(4, 60_000) + shared_words[:36],
        random_words(7, 40) + ["between"] + random_words(7, 40),
        ["a"] * 35,
        ["b"] * 36,
        *[[f"own{index}", *shared_words[60:100]] for index in range(300)],
    ]
    assert_matches_brute_force(
        spark, [*EDGE_CASE_TEXTS, *map(" ".join, texts), "\n\t".join(shared_words)], 35
    )


@pytest.mark.parametrize("hash_bits", [64, 12, 3])
def test_handles_branches_cycles_and_hash_collisions(spark, hash_bits):
    rng = random.Random(0)
    texts = [random_words(seed, rng.randrange(80), vocabulary=3) for seed in range(30)]
    texts += [random_words(seed % 25, 40) for seed in range(30)] + [["x", "y", "z"] * 9]
    assert_matches_brute_force(
        spark, list(map(" ".join, texts)), 7, hash_bits=hash_bits
    )


def test_preserves_whitespace_around_removed_span(spark):
    result = remove_repeated_spans(
        documents(spark, ["title\n\na b  c\nend", "a b c"]), window=3
    )
    assert [row.text for row in collect_sorted_by_id(result)] == ["title\n\n\nend", ""]
