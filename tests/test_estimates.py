"""Tests for sketches and models against exact results computed with NumPy."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest

from cardsift.queries import analysis
from cardsift.schemas import FEATURES, SOURCE_FEATURES
from tests.building import make_audit_record, make_transaction, write_inputs
from tests.comparing import run_sql_definition

FEATURE_LIST = list(FEATURES)


@pytest.fixture(params=["sample_folder", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def blob_folder(tmp_path_factory):
    """Write eight well-separated, imbalanced clusters with a weak fraud signal, a duplicate and a null."""
    rng = np.random.default_rng(3)
    centroids = np.repeat(
        rng.normal(0, 30, (8, 28)), [900, 400, 200, 100, 40, 10, 3, 1], axis=0
    )
    noise = rng.normal(size=centroids.shape)
    labels = noise[:, 3] + rng.normal(size=len(noise)) > 1.5
    rows = [
        make_transaction(
            rng.uniform(0, 5e6),
            rng.uniform(0, 99),
            label=int(label),
            **dict(zip(SOURCE_FEATURES, point)),
        )
        for point, label in zip(centroids + noise, labels)
    ]
    rows += [rows[0], make_transaction(1, 1, v5=None)]
    return write_inputs(
        tmp_path_factory.mktemp("blobs"),
        bronze_transactions=rows,
        file_audit=[make_audit_record()],
    )


def result(query, spark, folder):
    return query(spark, folder).toArrow().to_pandas()


def silver(folder):
    return run_sql_definition(folder, "silver_transform").to_pandas()


def test_mahalanobis_distances_match_numpy(spark, sample_folder):
    silver_pdf = (
        silver(sample_folder)
        .drop_duplicates("transaction_id")
        .sort_values("transaction_id")
    )
    deviations = (silver_pdf[FEATURE_LIST] - silver_pdf[FEATURE_LIST].mean()).to_numpy()
    expected = (deviations @ np.linalg.inv(np.cov(deviations.T)) * deviations).sum(
        axis=1
    )
    actual_pdf = result(analysis.feature_outlier_distance, spark, sample_folder)
    assert actual_pdf.sort_values(
        "transaction_id"
    ).squared_distance.to_numpy() == pytest.approx(expected)


@pytest.mark.parametrize(
    ("size", "last_feature", "is_singular"),
    [
        (28, lambda points: points[:, -1], True),
        (29, lambda points: points[:, -1], False),
        (99, lambda points: 0.1, True),
        (99, lambda points: 0.3 * points[:, 0] - points[:, 1], True),
        (99, lambda points: 1e6 + 1e-3 * points[:, -1], False),
    ],
)
def test_distances_are_null_iff_covariance_is_singular(
    spark, tmp_path, size, last_feature, is_singular
):
    points = np.random.default_rng(1).normal(size=(size, 28))
    points[:, -1] = last_feature(points)
    rows = [
        make_transaction(1, 1, **dict(zip(SOURCE_FEATURES, point))) for point in points
    ]
    input_dir = write_inputs(
        tmp_path, bronze_transactions=rows, file_audit=[make_audit_record()]
    )
    distances = result(
        analysis.feature_outlier_distance, spark, input_dir
    ).squared_distance
    assert list(distances.isna()) == [is_singular] * size
    assert distances.sum() == pytest.approx(0 if is_singular else 28 * (size - 1))


def optimal_k_means_cost(points, num_runs=10, k=8):
    def squared_distances(centroids):
        return np.stack(
            [((points - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1
        )

    costs = []
    for rng in map(np.random.default_rng, range(num_runs)):
        centroids = [rng.choice(points)]
        while (
            len(centroids) < k
            and (min_distances := squared_distances(centroids).min(axis=1)).any()
        ):
            centroids.append(rng.choice(points, p=min_distances / min_distances.sum()))
        assignments = None
        while not np.array_equal(
            assignments, assignments := squared_distances(centroids).argmin(axis=1)
        ):
            centroids = [
                points[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        costs.append(squared_distances(centroids).min(axis=1).sum())
    return min(costs)


def fit_logistic_regression(features, labels, ridge):
    """Fit unaggregated rows by iteratively reweighted least squares; the last weight is the intercept."""
    design = np.column_stack([features, np.ones(len(labels))])
    penalty = np.diag([ridge * len(labels)] * features.shape[1] + [0])
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design @ weights))
        weighted_design = design.T * probs * (1 - probs)
        rhs = weighted_design @ design @ weights + design.T @ (labels - probs)
        weights = np.linalg.solve(weighted_design @ design + penalty, rhs)
    return weights


def area_under_curve(scores, labels):
    margins = scores[labels == 1][:, None] - scores[labels == 0]
    return (np.sign(margins).mean() + 1) / 2


@pytest.mark.parametrize("inputs", ["sample_folder", "blob_folder"])
def test_holdout_auc_meets_logistic_regression_baseline(spark, request, inputs):
    folder = request.getfixturevalue(inputs)
    silver_pdf = (
        silver(folder)
        .sort_values("review_score")
        .drop_duplicates("transaction_id", keep="last")
    )
    is_holdout = silver_pdf.transaction_date >= date(2026, 9, 12)
    predictions_pdf = result(analysis.label_model_benchmark, spark, folder)
    holdout_pdf = silver_pdf[is_holdout].merge(predictions_pdf, validate="1:1")
    assert (
        len(predictions_pdf) == len(holdout_pdf) == is_holdout.sum()
        and predictions_pdf.model_score.between(0, 1).all()
    )

    columns = [*FEATURES, "amount"]
    train_pdf = silver_pdf[~is_holdout]
    weights = fit_logistic_regression(
        train_pdf[columns].to_numpy(float), train_pdf["class"].to_numpy(), ridge=0
    )
    baseline_auc = area_under_curve(
        holdout_pdf[columns].to_numpy(float) @ weights[:-1], holdout_pdf["class"]
    )
    assert (
        area_under_curve(holdout_pdf.model_score.to_numpy(), holdout_pdf["class"])
        >= baseline_auc - 0.02
    )


def test_models_handle_single_class_and_constant_features(spark, tmp_path):
    rows = [make_transaction(1, 5), make_transaction(2, 6), make_transaction(5e6, 7)]
    input_dir = write_inputs(
        tmp_path, bronze_transactions=rows, file_audit=[make_audit_record()]
    )
    assert analysis.fit_rule_weights(spark, input_dir).count() == 0
    assert [
        row.model_score
        for row in analysis.label_model_benchmark(spark, input_dir).collect()
    ] == [None]
    clusters_pdf = result(analysis.feature_clusters, spark, input_dir)
    assert (
        clusters_pdf.cluster_id.nunique() == 1
        and list(clusters_pdf.squared_distance) == [0] * 3
    )
