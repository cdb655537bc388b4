"""Behavioural segmentation using k-means over the anonymized features.

Centres are initialized with k-means|| (Bahmani et al., 2012). MLlib's implementation clusters the
candidates only once and often converges to a poor local optimum when cluster sizes are imbalanced.
This one clusters them with multiple restarts, which requires no extra pass over the data.

Each pass is a Spark job over all rows. Only the centres (about a hundred at most) are collected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.schemas import FEATURES
from cardsift.sources.scratch import materialize

_SAMPLING_ROUNDS = 3
_OVERSAMPLING_FACTOR = 4
_RESTARTS = 30
# Iterations over the small candidate set, used only to initialize the full-data iterations.
_ITERATIONS_PER_RESTART = 20
# Stop when an iteration reduces the total squared distance by less than this fraction.
_MIN_GAIN = 0.002

# Takes a record batch, its features, and each row's nearest centre index and squared distance.
_BatchMapper = Callable[[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray], dict]


def feature_clusters(distinct_df: DataFrame, k: int = 8) -> DataFrame:
    """Return each transaction's cluster and its squared distance from the cluster mean."""
    df = materialize(distinct_df.select("transaction_id", "class", *FEATURES))
    candidates = np.array(df.select(*FEATURES).head(1))
    if not len(candidates):
        return df.selectExpr(
            "transaction_id", "class", "0 cluster_id", "0D squared_distance"
        )
    for sampling_round in range(_SAMPLING_ROUNDS):
        sampled = _sample_by_distance(
            df, candidates, _OVERSAMPLING_FACTOR * k, sampling_round
        )
        candidates = np.unique([*candidates, *sampled], axis=0)
    means, sizes, _ = _compute_cluster_means(df, candidates)
    means = _fit_local_kmeans(means, sizes, k)

    while True:
        centres = means
        means, sizes, cost = _compute_cluster_means(df, centres)
        if sizes @ ((means - centres) ** 2).sum(axis=1) <= _MIN_GAIN * cost:
            break

    def build_assignments(batch, points, labels, _):
        return {
            "transaction_id": batch["transaction_id"],
            "class": batch["class"],
            "cluster_id": labels.astype("int32"),
            "squared_distance": ((points - means[labels]) ** 2).sum(axis=1),
        }

    schema = "transaction_id string, class int, cluster_id int, squared_distance double"
    return _map_nearest_centres(df, centres, build_assignments, schema)


def _map_nearest_centres(
    df: DataFrame, centres: np.ndarray, mapper: _BatchMapper, schema: str
) -> DataFrame:
    """Find each row's nearest centre, then build each batch's output columns with ``mapper``."""
    features = list(FEATURES)

    def assign_centres(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.column_stack(batch.select(features).columns)
            offsets = (points - centre for centre in centres)
            distances = np.array(
                [np.einsum("ij,ij->i", offset, offset) for offset in offsets]
            )
            yield pa.record_batch(
                mapper(batch, points, distances.argmin(0), distances.min(0))
            )

    return df.mapInArrow(assign_centres, schema)


def _sample_by_distance(
    df: DataFrame, centres: np.ndarray, sample_size: int, seed: int
) -> list[list]:
    """Sample rows with probability proportional to their squared distance from the nearest centre.

    Each row's priority is that distance divided by an exponential variate, and the top priorities
    are kept. The variate is derived from the row's ID, so task retries produce the same sample.
    """

    def select_top_candidates(batch, points, _, distances):
        priorities = distances / batch["wait"].to_numpy()
        top_indices = np.argsort(-priorities)[:sample_size]
        return {"speed": priorities[top_indices], "point": list(points[top_indices])}

    exp_variate = F.expr(
        f"-ln((pmod(xxhash64(transaction_id, {seed}), 1000000007) + 0.5D) / 1000000007)"
    )
    with_variates = df.select(exp_variate.alias("wait"), *FEATURES)
    candidates = _map_nearest_centres(
        with_variates,
        centres,
        select_top_candidates,
        "speed double, point array<double>",
    )
    return [
        row.point
        for row in candidates.orderBy(F.desc("speed")).limit(sample_size).collect()
    ]


def _compute_cluster_means(
    df: DataFrame, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the cluster means, cluster sizes and total squared distance for the given centres."""

    def compute_partial_sums(_, points, labels, distances):
        membership = np.arange(len(centres))[:, None] == labels
        sums = membership @ np.column_stack([points, np.ones(len(points)), distances])
        return {"place": np.arange(sums.size), "total": sums.ravel()}

    partial_sums = _map_nearest_centres(
        df.select(*FEATURES),
        centres,
        compute_partial_sums,
        "place bigint, total double",
    )
    totals = [
        total
        for _, total in sorted(partial_sums.groupBy("place").sum("total").collect())
    ]
    sums, sizes, costs = np.hsplit(np.reshape(totals, (len(centres), -1)), [-2, -1])
    return (
        np.where(sizes > 0, sums / np.maximum(sizes, 1), centres),
        sizes.ravel(),
        costs.sum(),
    )


def _fit_local_kmeans(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Run weighted k-means++ on the candidates with restarts and return the lowest-cost centres."""
    points, weights = points[weights > 0], weights[weights > 0]

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centres) ** 2).sum(axis=2)

    def fit_once(seed: int) -> np.ndarray:
        rng = np.random.default_rng(seed)
        centres = points[:0]
        sampling_weights = weights
        while len(centres) < k and sampling_weights.any():
            centres = np.vstack(
                [
                    centres,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centres).min(axis=1)
        for _ in range(_ITERATIONS_PER_RESTART):
            labels = squared_distances(centres).argmin(axis=1)
            member_weights = weights * (np.unique(labels)[:, None] == labels)
            centres = (
                member_weights @ points / member_weights.sum(axis=1, keepdims=True)
            )
        return centres

    return min(
        map(fit_once, range(_RESTARTS)),
        key=lambda centres: weights @ squared_distances(centres).min(1),
    )
