"""Check winnowing against a brute-force search for every benchmark n-gram in every document."""

import random
import re

import pytest

from tests.building import make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    random_words,
)
from tractwise.llm.decontamination import find_contamination

BENCHMARK_SCHEMA = "item_id bigint, text string"


def split_words(text: str | None) -> list[str]:
    return re.findall(
        "[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(
    text: str | None, items: list[tuple]
) -> tuple[int, set[int], list[int]]:
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        width = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[pos : pos + width])
            for pos in range(len(item_words) - width + 1)
        } - {()}
        for pos in range(len(words) - width + 1):
            if tuple(words[pos : pos + width]) in ngrams:
                hit_positions.update(range(pos, pos + width))
                matched_ids.add(item_id)
    return len(words), hit_positions, sorted(matched_ids - {None})


@pytest.mark.parametrize(
    "options", [{}, {"gram_words": 2, "broadcast_fingerprints": 0}]
)
def test_finds_all_shared_ngrams_for_any_item_length(spark, options):
    rng = random.Random(0)
    items = [
        (size, " ".join(random_words(size, size, 40)))
        for size in (*range(1, 16), 30, 60)
    ]
    items += [(70, "same " * 20), (71, None), (72, "?!"), (73, "İ éa"), (74, "İ Éa")]
    items += [(30, "Listed twice"), items[-1], (None, "no id")]
    texts = [
        *EDGE_CASE_TEXTS,
        "it is LISTED, twice; no id",
        " ".join(random_words(0, 20_000) + [items[16][1]]),
    ]
    for seed in range(60):
        item_words = rng.choice(items[:17])[1].upper().split()
        excerpt = item_words[rng.choice([0, 0, 1, 5]) :][: rng.choice([12, 13, 14, 99])]
        texts.append(
            "-".join(
                random_words(seed, seed % 4, 40)
                + excerpt
                + random_words(seed + 1, seed % 3, 40)
            )
        )

    result = find_contamination(
        documents(spark, texts), make_df(spark, BENCHMARK_SCHEMA, items), **options
    )
    for row, text in zip(collect_sorted_by_id(result), texts, strict=True):
        hit_positions = [pos for span in row.spans for pos in range(*span)]
        assert (
            row.n_words,
            set(hit_positions),
            row.item_ids,
        ) == brute_force_contamination(text, items)
        assert row.n_hit == len(hit_positions)


def test_five_percent_threshold_is_inclusive(spark):
    item_words = random_words(0, 13)
    texts = [
        " ".join(item_words + ["x"] * n_filler) for n_filler in (19 * 13, 19 * 13 + 1)
    ]
    benchmark = make_df(spark, BENCHMARK_SCHEMA, [(1, " ".join(item_words))])
    result = find_contamination(documents(spark, [*texts, ""]), benchmark)
    assert [row.contaminated for row in collect_sorted_by_id(result)] == [
        True,
        False,
        False,
    ]


def test_empty_benchmark_flags_nothing(spark):
    (row,) = find_contamination(
        documents(spark, ["a b"]), make_df(spark, BENCHMARK_SCHEMA, [])
    ).collect()
    assert tuple(row) == (0, 2, 0, [], [], False)
