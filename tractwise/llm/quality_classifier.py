"""A quality classifier: calibrated kernel ridge regression on document statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, which reduces
training to a fixed-size linear system. Each partition computes partial sums of the normal
equations, so every labelled row is used and only the sums are collected to the driver. Isotonic
regression then maps ridge scores to probabilities. It is fitted on out-of-fold scores, which need
no extra training pass because the normal equations are accumulated per fold.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.llm.batches import (
    WordBatch,
    to_list_array,
    map_text_batches,
    lengths_to_offsets,
    reduce_windows,
)
from tractwise.llm.corpus import checkpoint_result, select_texts
from tractwise.sources.scratch import materialize, materialize_with_metrics

# Character classes whose relative frequencies are included in the document statistics.
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+/<=>@\\^_`|~[]{}",
    "line_breaks": "\n",
}
STATISTIC_NAMES = (
    "log_words",
    "word_length",
    "word_length_spread",
    "short_words",
    "stutters",
    "repeated_words",
    "repeated_phrases",
    *_CHARACTER_CLASSES,
)
_NUM_FOLDS = 3
_ROWS_PER_TASK = 20_000
_ROWS_PER_PRODUCT = 2048
# For calibration, ridge scores are clipped to this range and grouped into bins of width 1 / 200.
_SCORE_STEPS, _SCORE_RANGE = 200, (-0.5, 1.5)


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features that approximate a Gaussian kernel on standardised statistics."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, scales: np.ndarray, n_features: int, seed: int) -> "FourierFeatures":
        """Sample random features for the kernel ``exp(-|(x - y) / scales|^2 / 2)``."""
        rng = np.random.default_rng(seed)
        frequencies = rng.standard_normal((len(scales), n_features)) / scales[:, None]
        return cls(frequencies, rng.uniform(0, 2 * math.pi, n_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return math.sqrt(2 / len(self.phases)) * np.cos(
            statistics @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """A ridge model with the mean label as its intercept, plus an isotonic calibration curve."""

    features: FourierFeatures
    weights: np.ndarray
    mean_label: float
    curve: tuple[np.ndarray, np.ndarray]

    def score(self, stats_df: DataFrame) -> DataFrame:
        """Return ``ridge_score`` and calibrated ``score`` for ``document_statistics`` output."""

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, feature_matrix in _iter_feature_batches(batches, self.features):
                ridge = feature_matrix @ self.weights + self.mean_label
                scores = {
                    "ridge_score": ridge,
                    "score": np.interp(ridge, *self.curve).clip(0, 1),
                }
                yield pa.record_batch({"doc_id": batch["doc_id"], **scores})

        return stats_df.mapInArrow(
            score_batches, "doc_id bigint, ridge_score double, score double"
        )


@checkpoint_result
def score_quality(documents: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Train on the labelled documents with ``fit_quality_model``, then score all documents.

    Returns each document's ``ridge_score`` and ``score``, the probability of label 1. Both depend
    only on the text. Null and empty texts are also scored, and long texts are never truncated. See
    ``corpus`` for other edge cases.
    """
    stats_df = materialize(document_statistics(documents))
    return fit_quality_model(stats_df, labels, **options).score(stats_df)


def document_statistics(documents: DataFrame) -> DataFrame:
    """Compute each document's ``statistics`` array, in ``STATISTIC_NAMES`` order."""
    return map_text_batches(
        select_texts(documents),
        _compute_batch_statistics,
        "doc_id bigint, statistics array<double>",
    )


def fit_quality_model(
    stats_df: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    bandwidth: float = 1.0,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on the ``document_statistics`` rows whose ``quality`` in ``labels`` is 0 or 1.

    Other labels are ignored, and multiple labels for a document are averaged. With a single class,
    every score equals that class; with no labels, every score is 0.5. ``bandwidth`` is the kernel
    width in units of the RMS distance from the mean document, and ``penalty`` is the L2
    regularisation strength.
    """
    labels_by_doc = labels.filter(F.col("quality").cast("double").isin(0, 1)).groupBy(
        "doc_id"
    )
    # Assign duplicates to the same fold to prevent leakage between training and validation data.
    fold = F.pmod(F.xxhash64("statistics"), F.lit(_NUM_FOLDS))
    stddevs = [
        F.stddev_pop(F.col("statistics")[index])
        for index in range(len(STATISTIC_NAMES))
    ]
    train_df, metrics = materialize_with_metrics(
        stats_df.join(
            labels_by_doc.agg(F.avg(F.col("quality").cast("double")).alias("label")),
            "doc_id",
        ).select("statistics", "label", fold.alias("fold")),
        rows=F.count("*"),
        mean_label=F.coalesce(F.avg("label"), F.lit(0.5)),
        spreads=F.array(
            *[F.when(stddev > 1e-9, stddev).otherwise(1.0) for stddev in stddevs]
        ),
    )
    train_df = train_df.coalesce(metrics["rows"] // _ROWS_PER_TASK + 1)
    scales = np.array(metrics["spreads"]) * bandwidth * math.sqrt(len(STATISTIC_NAMES))
    features = FourierFeatures.draw(scales, n_features, seed)
    mean_label = metrics["mean_label"]

    def solve_ridge(equations: np.ndarray) -> np.ndarray:
        return np.linalg.solve(
            equations[:, :-1] + penalty * np.eye(n_features), equations[:, -1]
        )

    fold_equations = _compute_normal_equations(train_df, features, mean_label)
    total_equations = fold_equations.sum(axis=0)
    cv_weights = np.array(
        [solve_ridge(total_equations - held_out) for held_out in fold_equations]
    )
    bins = _bin_out_of_fold_scores(train_df, features, cv_weights, mean_label)
    curve = isotonic_curve(bins or [(1, mean_label, mean_label)])
    return QualityModel(features, solve_ridge(total_equations), mean_label, curve)


def isotonic_curve(
    bins: list[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) on ascending bins of (row count, score sum, label sum).

    Returns the mean score and the mean label of each pool. Both arrays are increasing.
    """
    pools = []
    for pool in np.array(bins, float):
        while pools and pools[-1][2] * pool[0] >= pool[2] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    row_counts, score_sums, label_sums = np.transpose(pools)
    return score_sums / row_counts, label_sums / row_counts


def _compute_normal_equations(
    train_df: DataFrame, features: FourierFeatures, mean_label: float
) -> np.ndarray:
    """Return the augmented matrix ``[Z'Z | Z'y]`` for each fold."""
    shape = (_NUM_FOLDS, len(features.phases), len(features.phases) + 1)

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch, feature_matrix in _iter_feature_batches(batches, features):
            augmented = np.column_stack(
                [feature_matrix, batch["label"].to_numpy() - mean_label]
            )
            for fold in range(_NUM_FOLDS):
                fold_rows = augmented[batch["fold"].to_numpy() == fold]
                sums[fold] += fold_rows[:, :-1].T @ fold_rows
        yield pa.record_batch({"entry": np.arange(sums.size), "value": sums.ravel()})

    partial_sums_df = train_df.mapInArrow(accumulate, "entry bigint, value double")
    totals = (
        partial_sums_df.groupBy("entry").agg(F.sum("value").alias("value")).toArrow()
    )
    equations = np.zeros(math.prod(shape))
    equations[totals["entry"].to_numpy()] = totals["value"].to_numpy()
    return equations.reshape(shape)


def _bin_out_of_fold_scores(
    train_df: DataFrame,
    features: FourierFeatures,
    cv_weights: np.ndarray,
    mean_label: float,
) -> list[tuple[float, float, float]]:
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, feature_matrix in _iter_feature_batches(batches, features):
            ridge = (feature_matrix * cv_weights[batch["fold"].to_numpy()]).sum(
                axis=1
            ) + mean_label
            yield pa.record_batch(
                {"ridge": ridge.clip(*_SCORE_RANGE), "label": batch["label"]}
            )

    bins_df = (
        train_df.mapInArrow(predict, "ridge double, label double")
        .groupBy(F.floor(F.col("ridge") * _SCORE_STEPS))
        .agg(F.count("*"), F.sum("ridge"), F.sum("label"))
    )
    return [row[1:] for row in sorted(bins_df.collect())]


def _iter_feature_batches(
    batches: Iterator[pa.RecordBatch], features: FourierFeatures
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for offset in range(0, batch.num_rows, _ROWS_PER_PRODUCT):
            chunk = batch.slice(offset, _ROWS_PER_PRODUCT)
            yield chunk, features(
                chunk["statistics"].flatten().to_numpy().reshape(chunk.num_rows, -1)
            )


def _compute_batch_statistics(batch: pa.RecordBatch) -> dict:
    words = WordBatch(batch["text"])
    hashes = words.hashes()
    lengths = words.ends - words.starts
    n_words = np.maximum(words.counts, 1)

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(values)[words.bounds]) / n_words

    def duplicate_ngram_ratio(n: int) -> np.ndarray:
        """Return the fraction of words that start an n-gram seen earlier in the same text."""
        keys = words.owner << 40 | (reduce_windows(hashes, n) >> np.uint64(24)).view(
            np.int64
        )
        keys = np.sort(keys[words.starts_window(n)])
        duplicate_keys = keys[1:][keys[1:] == keys[:-1]]
        return np.bincount(duplicate_keys >> 40, minlength=batch.num_rows) / n_words

    def char_class_ratio(characters: str) -> np.ndarray:
        lookup_table = bytes(chr(byte) in characters for byte in range(256))
        positions = np.flatnonzero(
            np.frombuffer(words.data.translate(lookup_table), bool)
        )
        return np.diff(np.searchsorted(positions, words.text_offsets)) / np.diff(
            words.text_offsets
        )

    mean_length = mean_per_word(lengths)
    variance = np.maximum(mean_per_word(lengths**2) - mean_length**2, 0)
    ratios = [
        mean_per_word((lengths == 2) | (lengths == 3)),
        mean_per_word((hashes == np.roll(hashes, 1)) & (words.position > 0)),
        duplicate_ngram_ratio(1),
        duplicate_ngram_ratio(4),
        *map(char_class_ratio, _CHARACTER_CLASSES.values()),
    ]
    # Log and square-root transforms keep outliers from dominating the feature scales.
    log_sizes = np.log1p([words.counts, mean_length, np.sqrt(variance)])
    statistics = np.vstack([log_sizes, np.sqrt(ratios)]).T
    offsets = np.arange(batch.num_rows + 1) * len(STATISTIC_NAMES)
    return {
        "doc_id": batch["doc_id"],
        "statistics": to_list_array(statistics.ravel(), offsets),
    }
