"""Check the quality rules and classifier against plain Python references and held-out labels."""

import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tests.building import make_df
from tests.comparing import run_named_query
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    corrupt_text,
    random_words,
    random_sentences,
)
from tractwise.llm import quality_classifier, quality_rules, queries
from tractwise.llm.quality_rules import (
    RULES,
    Rule,
    apply_quality_rules,
    estimate_rule_accuracies,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_labeled_corpus(size: int) -> tuple[list[str], list[bool]]:
    is_good = [seed % 5 > 0 for seed in range(size)]
    texts = [random_sentences(seed, 10 + seed % 30) for seed in range(size)]
    return [
        t if is_good[seed] else corrupt_text(t, seed) for seed, t in enumerate(texts)
    ], is_good


def reference_text_counts(text: str) -> tuple[int, ...]:
    words = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if re.search(r"\S", line, re.ASCII)]
    ngrams = [tuple(words[pos : pos + 8]) for pos in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        pos + i
        for pos, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_python_reference(spark, sample_texts):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n \na\na\r\n \n<b>|",
        " ".join(random_words(0, 100_000, vocabulary=5)),
    ]
    texts += [" ".join(random_words(seed, seed, vocabulary=2)) for seed in range(60)]
    texts += sample_texts.values()
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    rows = collect_sorted_by_id(
        quality_rules.text_statistics(documents(spark, texts)).select(*columns)
    )
    assert [row[1:] for row in rows] == [
        reference_text_counts(text or "") for text in texts
    ]


def test_random_rule_gets_low_accuracy_and_is_outvoted(spark):
    texts, is_good = make_labeled_corpus(400)
    rules = [*RULES, Rule("coin", "n_words % 3 > 0", "n_words % 3 = 0")]
    rule_results = apply_quality_rules(documents(spark, texts), rules)
    rows = collect_sorted_by_id(rule_results)
    assert [row.kept for row in rows] == is_good
    assert sum(row.kept and row.votes.endswith("-") for row in rows) > 80

    accuracies = dict(
        estimate_rule_accuracies(rule_results, rules)
        .select("rule", "accuracy_on_good")
        .collect()
    )
    assert accuracies.pop("coin") == pytest.approx(2 / 3, abs=0.08)
    assert min(accuracies.values()) > 0.98


def test_clean_corpus_drops_only_documents_failing_base_thresholds(spark):
    words = random_sentences(0, 20).split()
    boundary_cases = [
        words[:19],
        words[:20],
        words[:51] + words[:9],
        words[:50] + words[:9],
    ]
    texts = [
        *map(" ".join, boundary_cases),
        *(random_sentences(seed, 12) for seed in range(100)),
    ]
    rows = collect_sorted_by_id(apply_quality_rules(documents(spark, texts)))
    assert [row.base_failed for row in rows[:4]] == [True, False, False, True]
    assert all(row.kept for row in rows[4:]) and not rows[0].kept and not rows[3].kept


def test_rules_and_classifier_agree_with_sample_labels(sample):
    labels = pd.read_parquet(sample.path("labels"))
    rule_results = (
        run_named_query(queries.rule_verdicts, sample)
        .merge(labels)
        .query("not base_failed")
    )
    classifier_results = (
        run_named_query(queries.quality_scores, sample).merge(labels).query("held_out")
    )
    for results, prediction_col in [
        (rule_results, "kept"),
        (classifier_results, "predicted"),
    ]:
        keep_rate = results.groupby("quality")[prediction_col].mean()
        assert keep_rate[0] < 0.1 and keep_rate[1] > 0.98


def test_scores_depend_on_text_and_ignore_held_out_labels(spark):
    texts, is_good = make_labeled_corpus(300)
    held_out = [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in range(300)]
    labels_with_flipped_holdout = [
        (i, int(good != held_out[i])) for i, good in enumerate(is_good)
    ]
    invalid_labels = [(None, 1), (1, None), (2, 7), (9999, 0)]
    labels = make_df(
        spark, LABELS_SCHEMA, labels_with_flipped_holdout * 2 + invalid_labels
    )
    rows = collect_sorted_by_id(
        queries.classify_with_holdout(
            documents(spark, texts * 2 + EDGE_CASE_TEXTS), labels
        )
    )

    assert [(row.held_out, row.predicted) for row in rows[:300]] == list(
        zip(held_out, is_good)
    )
    assert [row.score for row in rows[:300]] == pytest.approx(
        [row.score for row in rows[300:600]]
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_fit_matches_closed_form_ridge_and_is_calibrated_on_noisy_labels(spark):
    texts, is_good = make_labeled_corpus(1000)
    noisy_labels = np.array(is_good) & (np.random.default_rng(0).random(1000) < 0.7)
    doc_stats = quality_classifier.document_statistics(documents(spark, texts))
    model = quality_classifier.fit_quality_model(
        doc_stats, make_df(spark, LABELS_SCHEMA, enumerate(noisy_labels.astype(int)))
    )
    features = model.features(
        np.array([row.statistics for row in collect_sorted_by_id(doc_stats)])
    )
    regularized_gram = features.T @ features + 0.1 * np.eye(256)
    expected_weights = np.linalg.solve(
        regularized_gram, features.T @ (noisy_labels - noisy_labels.mean())
    )
    assert model.weights == pytest.approx(expected_weights, abs=1e-8)
    scores = np.array(
        [row.score for row in collect_sorted_by_id(model.score(doc_stats))]
    )
    assert np.abs(scores - 0.7 * np.array(is_good)).mean() < 0.05


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(0, 1)], 1.0), ([(0, 0), (1, 0)], 0.0)]
)
def test_empty_or_single_class_labels_give_constant_score(spark, labels, score):
    corpus = documents(spark, EDGE_CASE_TEXTS)
    scored = quality_classifier.score_quality(
        corpus, make_df(spark, LABELS_SCHEMA, labels)
    )
    assert {row.score for row in scored.collect()} == {score}


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    scales = np.array([1.0, 2.0, 4.0])
    features = quality_classifier.FourierFeatures.draw(scales, 20_000, seed=0)(points)
    kernel = np.exp(-(((points[:, None] - points) / scales) ** 2).sum(axis=2) / 2)
    assert np.abs(features @ features.T - kernel).max() < 0.03


def test_isotonic_regression_pools_adjacent_violators():
    scores, labels = quality_classifier.isotonic_curve(
        [(1, 0, 0), (1, 1, 1), (3, 6, 1), (2, 6, 2)]
    )
    assert (list(scores), list(labels)) == ([0, 7 / 4, 3], [0, 0.5, 1])
