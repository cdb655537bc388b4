"""Score quality from document statistics using kernel ridge regression and isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel with a fixed-size
linear model. Each partition computes partial sums of the normal equations, so all labelled rows are
used and only one small matrix is collected to the driver.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.llm.documents import text_or_empty
from cardsift.llm.tasks import map_column, sum_partitions
from cardsift.skew import repartition_small_input
from cardsift.sources.scratch import materialize
from cardsift.workers import RecordBatches, map_batches

# The fraction of a text's bytes in each of these classes is used as a statistic.
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops_and_commas": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#*$%&|<>",
}
STATISTICS = (
    "log_words",
    "log_word_length",
    "short_words",
    "vocabulary_growth",
    "doubled_words",
    "repeated_triples",
    "repeated_lines",
    "log_line_words",
    *_BYTE_CLASSES,
)
_BYTE_CLASS_MASKS = np.array(
    [
        [byte in byte_class for byte in range(256)]
        for byte_class in _BYTE_CLASSES.values()
    ]
)
_ROWS_PER_BATCH = 2048
_CALIBRATION_BINS = 1000
# When standardising a statistic, floor its standard deviation and clip its z-score to these limits.
_MIN_STDDEV = 0.02
_MAX_Z_SCORE = 6.0


@dataclass(frozen=True)
class TrainingConfig:
    features: int = 384
    # Kernel bandwidth, in standard deviations of the statistics.
    bandwidth: float = math.sqrt(len(STATISTICS))
    penalty: float = 0.1
    seed: int = 7


DEFAULT_TRAINING_CONFIG = TrainingConfig()


class FourierMap(NamedTuple):
    """Features whose dot product approximates ``1 + exp(-distance**2 / (2 * bandwidth**2))``."""

    means: np.ndarray
    spreads: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        z_scores = (statistics - self.means) / self.spreads
        angles = z_scores.clip(-_MAX_Z_SCORE, _MAX_Z_SCORE) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / math.sqrt(
            angles.shape[1]
        )
        return np.hstack([features, np.ones((len(features), 1))])


class QualityModel(NamedTuple):
    """Ridge weights and the isotonic calibration curve that maps ridge scores to probabilities."""

    fourier: FourierMap
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray


def compute_text_statistics(text: bytes) -> list[float]:
    """Compute the ``STATISTICS`` of a whole text. All values are 0 for an empty text."""
    words = text.lower().split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_count = max(len(words), 1)
    word_lengths = np.fromiter(map(len, words), np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)
    trigrams = (hashes[:-2] * np.uint64(31) + hashes[1:-1]) * np.uint64(31) + hashes[2:]
    byte_class_counts = _BYTE_CLASS_MASKS @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    return [
        math.log1p(len(words)),
        math.log1p(word_lengths.sum() / word_count),
        np.count_nonzero(word_lengths <= 3) / word_count,
        math.log1p(len(words) - _count_duplicates(hashes)) / math.log1p(word_count),
        np.count_nonzero(hashes[1:] == hashes[:-1]) / word_count,
        _count_duplicates(trigrams) / word_count,
        (len(lines) - len(set(lines))) / max(len(lines), 1),
        math.log1p(len(words) / max(len(lines), 1)),
        *(byte_class_counts / max(len(text), 1)),
    ]


def _count_duplicates(values: np.ndarray) -> int:
    sorted_values = np.sort(values)
    return np.count_nonzero(sorted_values[1:] == sorted_values[:-1])


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``statistics``, materialized for reuse in fitting and scoring."""

    def compute_batch_statistics(texts: pa.Array) -> list[pa.Array]:
        rows = map(compute_text_statistics, texts.cast(pa.large_binary()).to_pylist())
        return [pa.array(rows, pa.list_(pa.float64()))]

    texts = repartition_small_input(
        docs.select("doc_id", text_or_empty().alias("text")), read_from=docs
    )
    return materialize(
        map_column(texts, "text", compute_batch_statistics, "statistics array<double>")
    )


def fit_quality(
    statistics: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> QualityModel:
    """Fit the model on all documents covered by ``labels`` (``doc_id``, ``quality`` as 0 or 1).

    Calibration uses out-of-fold scores from a two-fold split, with duplicates in the same fold.
    Null labels are skipped. Each label of a document is a separate training example, so two
    conflicting labels cancel out. With no labels, every text scores 0.5.
    """
    valid_labels = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    fold_col = F.pmod(F.xxhash64("statistics"), F.lit(2)).alias("half")
    examples = materialize(
        statistics.join(valid_labels, "doc_id").select(
            "statistics", "quality", fold_col
        )
    )
    fourier = _fit_fourier_map(examples, config)
    num_features = 2 * fourier.frequencies.shape[1] + 1

    def accumulate_normal_equations(batches: RecordBatches) -> np.ndarray:
        """Return each fold's feature Gram matrix, with the right-hand side as the last column."""
        sums = np.zeros((2, num_features, num_features + 1))
        for batch in _pieces(batches):
            rows = np.column_stack(
                [fourier(_to_feature_matrix(batch)), batch["quality"].to_numpy()]
            )
            for fold, fold_sum in enumerate(sums):
                fold_rows = rows[batch["half"].to_numpy() == fold]
                fold_sum += fold_rows[:, :-1].T @ fold_rows
        return sums

    def solve_ridge(sums: np.ndarray) -> np.ndarray:
        return np.linalg.solve(
            sums[:, :-1] + config.penalty * np.eye(num_features), sums[:, -1]
        )

    sums_by_fold = sum_partitions(examples, accumulate_normal_equations)
    out_of_fold_weights = np.stack(
        [solve_ridge(sums_by_fold[1]), solve_ridge(sums_by_fold[0])]
    )
    curve = _fit_calibration(examples, fourier, out_of_fold_weights)
    return QualityModel(fourier, solve_ridge(sums_by_fold.sum(axis=0)), *curve)


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of label 1. Equal texts get equal scores."""

    def score_batches(batches: RecordBatches) -> RecordBatches:
        for batch in _pieces(batches):
            ridge_scores = (
                model.fourier(_to_feature_matrix(batch)) @ model.weights
            ).round(9)
            scores = np.interp(ridge_scores, model.ridge_scores, model.probabilities)
            yield batch.select(["doc_id"]).append_column("score", pa.array(scores))

    return map_batches(
        statistics,
        score_batches,
        statistics.select("doc_id").schema.add("score", "double"),
    )


def fit_isotonic_curve(
    bins: list[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators and return each pool's mean score and label, both non-decreasing.

    ``bins`` holds (row count, score sum, label sum) tuples, sorted by score.
    """
    pools: list[np.ndarray] = []
    for sums in bins:
        pool = np.array(sums, np.float64)
        while pools and pools[-1][2] * pool[0] > pool[2] * pools[-1][0]:
            pool += pools.pop()
        pools.append(pool)
    row_counts, score_sums, label_sums = np.array(pools).T
    return score_sums / row_counts, label_sums / row_counts


def _fit_fourier_map(examples: DataFrame, config: TrainingConfig) -> FourierMap:
    columns = [F.col("statistics")[index] for index in range(len(STATISTICS))]
    means, stddevs = examples.agg(
        F.array(*(F.coalesce(F.avg(column), F.lit(0.0)) for column in columns)),
        F.array(
            *(
                F.greatest(F.stddev_pop(column), F.lit(_MIN_STDDEV))
                for column in columns
            )
        ),
    ).first()
    shape = len(STATISTICS), config.features // 2
    frequencies = np.random.default_rng(config.seed).normal(
        0, 1 / config.bandwidth, shape
    )
    return FourierMap(np.array(means), np.array(stddevs), frequencies)


def _fit_calibration(
    examples: DataFrame, fourier: FourierMap, weights_by_fold: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    def score_out_of_fold(batches: RecordBatches) -> RecordBatches:
        for batch in _pieces(batches):
            weights = weights_by_fold[batch["half"].to_numpy()]
            ridge_scores = (
                (fourier(_to_feature_matrix(batch)) * weights)
                .sum(axis=1)
                .clip(-0.5, 1.5)
            )
            yield pa.record_batch(
                {"ridge": ridge_scores, "quality": batch["quality"].cast(pa.float64())}
            )

    scored = map_batches(examples, score_out_of_fold, "ridge double, quality double")
    bins = scored.groupBy(F.floor(F.col("ridge") * _CALIBRATION_BINS / 2)).agg(
        F.count("*"), F.sum("ridge"), F.sum("quality")
    )
    return fit_isotonic_curve(
        [row[1:] for row in sorted(bins.collect())] or [(1, 0.0, 0.5)]
    )


def _pieces(batches: RecordBatches) -> RecordBatches:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            yield batch.slice(start, _ROWS_PER_BATCH)


def _to_feature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))
