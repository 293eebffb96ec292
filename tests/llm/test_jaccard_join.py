"""Check the count-vector R-tree join against an all-pairs comparison of shingle sets."""

import random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    random_words,
)
from tractwise.llm import jaccard_join
from tractwise.llm.jaccard_join import jaccard_classes


def brute_force_jaccard_classes(texts, width: int, percent: int) -> list[tuple]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {
            tuple(words[pos : pos + width])
            for pos in range(max(len(words) - width + 1, 1))
        }
        - {()}
        for words in tokenized
    ]
    adjacency = [
        [
            j
            for j, b in enumerate(shingles)
            if i != j and a and 100 * len(a & b) >= percent * len(a | b)
        ]
        for i, a in enumerate(shingles)
    ]
    components = list(range(len(shingles)))
    for _ in shingles:
        components = [
            min(components[j] for j in [i, *neighbors])
            for i, neighbors in enumerate(adjacency)
        ]
    return [
        (i, len(shingles[i]), components[i], len(adjacency[i]))
        for i in range(len(shingles))
    ]


def replace_random_words(
    words: list[str], n_edits: int, rng: random.Random
) -> list[str]:
    positions = set(rng.sample(range(len(words)), n_edits))
    return [
        f"x{rng.randrange(99)}" if pos in positions else word
        for pos, word in enumerate(words)
    ]


@pytest.mark.parametrize("tree", [{}, {"groups": 3, "leaf_points": 8, "fan_out": 3}])
def test_duplicates_clusters_chains_and_boilerplate_match_brute_force(spark, tree):
    rng = random.Random(0)
    texts = [
        replace_random_words(random_words(0, 100), rng.randrange(5), rng)
        for _ in range(80)
    ]
    texts += [random_words(1, 400)[shift : shift + 100] for shift in range(0, 300, 10)]
    texts += [random_words(2, 60) + random_words(seed, seed) for seed in range(3, 30)]
    texts += [
        random_words(3, 20_000),
        replace_random_words(random_words(3, 20_000), 100, rng),
        ["TWO", "words"],
    ]
    # Boundary cases: 6/8 shared shingles is exactly the threshold, and 6/9 is below it.
    texts += [
        random_words(40, 10),
        random_words(40, 12),
        random_words(41, 10),
        random_words(41, 13),
    ]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *map(" ".join, texts)]
    rng.shuffle(texts)
    result = jaccard_classes(documents(spark, texts), **tree)
    assert list(
        map(tuple, collect_sorted_by_id(result))
    ) == brute_force_jaccard_classes(texts, 5, 75)


def test_custom_shingle_width_and_threshold_on_overlapping_sets(spark):
    texts = [
        " ".join(random_words(seed, 3 + seed % 9, vocabulary=14)) for seed in range(120)
    ]
    result = jaccard_classes(documents(spark, texts), 1, 60, leaf_points=16)
    assert list(
        map(tuple, collect_sorted_by_id(result))
    ) == brute_force_jaccard_classes(texts, 1, 60)


def test_dense_clusters_are_linked_without_pairwise_verification(spark, monkeypatch):
    rng = random.Random(1)
    clustered = [
        replace_random_words(random_words(seed, 150), 2, rng)
        for seed in (0, 1)
        for _ in range(160)
    ]
    borderline = [
        replace_random_words(random_words(0, 150), n_edits, rng)
        for n_edits in (3, 4, 4, 5)
    ]
    texts = list(map(" ".join, [*clustered, *clustered[::7], *borderline]))
    rng.shuffle(texts)
    original_verify = jaccard_join._verify
    pair_counts = []

    def spy_verify(leaf_pairs, *args):
        pair_counts.append(leaf_pairs.count())
        return original_verify(leaf_pairs, *args)

    monkeypatch.setattr(jaccard_join, "_verify", spy_verify)
    result = jaccard_classes(documents(spark, texts), leaf_points=4, fan_out=5)
    assert list(
        map(tuple, collect_sorted_by_id(result))
    ) == brute_force_jaccard_classes(texts, 5, 75)
    # Each cluster fills 40 leaves, so exhaustive verification would take 820 leaf pairs per cluster.
    assert pair_counts[0] < 200
