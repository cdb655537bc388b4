"""Statistical models for retrospective evaluation of the rules. None feeds the review queue."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.rules import DEFAULT_SCORING_CONFIG, ScoringConfig
from cardsift.schemas import FEATURES
from cardsift.skew import repartition_small_input
from cardsift.sources.scratch import materialize

# A correlation matrix with an eigenvalue below this threshold is numerically singular.
_SINGULAR_EIGENVALUE = 1e-12


def _to_vector(columns: Sequence[str]) -> Column:
    return array_to_vector(F.expr(f"array({', '.join(columns)})"))


def fit_rule_weights(
    scored_df: DataFrame,
    rules: ScoringConfig = DEFAULT_SCORING_CONFIG,
    penalty: float = 0.00005,
) -> DataFrame:
    """Fit a logistic regression on historical labels and return each rule's weight and points.

    Minimizes the mean log loss plus ``penalty`` times the squared weights. The inputs are binary,
    so training only needs a single pass to count each input combination (at most 128).
    """
    rule_flags = [
        F.expr(r.condition).cast("int").alias(f"rule_{n}")
        for n, r in enumerate(rules.score_rules)
    ]
    combinations = np.array(
        scored_df.groupBy(*rule_flags, "class").count().collect(), dtype=float
    )
    terms = pa.table(
        {
            "term": [*[rule.reason for rule in rules.score_rules], "intercept"],
            "current_points": pa.array(
                [*[r.points for r in rules.score_rules], None], pa.int32()
            ),
        }
    )
    if len({combination[-2] for combination in combinations}) < 2:
        terms, weights = terms.slice(0, 0), np.empty(0)
    else:
        inputs = combinations[:, :-2]
        labels = combinations[:, -2]
        counts = combinations[:, -1]
        weights = _fit_logistic_weights(inputs, labels, counts / counts.sum(), penalty)
    return scored_df.sparkSession.createDataFrame(
        terms.append_column("weight", pa.array(weights))
    )


def _fit_logistic_weights(
    inputs: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit weights using damped Newton steps. The last weight is the unregularized intercept."""
    design = np.column_stack([inputs, np.ones(len(inputs))])
    ridge = np.append(np.full(inputs.shape[1], 2 * penalty), 0.0)
    weights = np.zeros(design.shape[1])
    for _ in range(200):
        probs = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (sample_weights * (probs - labels)) + ridge * weights
        hessian = (design.T * sample_weights * probs * (1 - probs)) @ design + np.diag(
            ridge
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(design @ step).max())
        if np.abs(step).max() < 1e-10:
            break
    return weights


def label_model_benchmark(scored_df: DataFrame, test_from: date) -> DataFrame:
    """Return the rule score and model score for transactions on or after ``test_from``.

    The model is a logistic regression on the features and the amount, trained on earlier
    transactions. Its score is null unless the training set contains both classes.
    """
    input_columns = [*FEATURES, "amount"]
    deduped_df = materialize(
        scored_df.groupBy("transaction_id").agg(
            *[
                F.expr(f"any_value({c}) AS {c}")
                for c in [*input_columns, "class", "transaction_date"]
            ],
            F.max("review_score").alias("review_score"),
        )
    )
    vector = _to_vector(input_columns)
    is_test = F.col("transaction_date") >= F.lit(test_from)
    train_df = repartition_small_input(deduped_df.where(~is_test)).select(
        "class", vector.alias("features")
    )
    test_df = deduped_df.where(is_test).withColumn("features", vector)

    if deduped_df.where(~is_test).select("class").distinct().count() < 2:
        model_score = F.lit(None).cast("double")
    else:
        test_df = (
            LogisticRegression(labelCol="class", tol=1e-5)
            .fit(train_df)
            .transform(test_df)
        )
        model_score = vector_to_array("probability")[1]
    return test_df.select(
        "transaction_id", "class", "review_score", model_score.alias("model_score")
    )


def feature_outlier_distance(deduped_df: DataFrame) -> DataFrame:
    """Return each transaction's squared Mahalanobis distance, or null if covariance is singular."""
    features_df = materialize(deduped_df.select("transaction_id", *FEATURES))
    mean, whitening = _fit_whitening(features_df)
    if whitening is None:
        return features_df.select(
            "transaction_id", F.lit(None).cast("double").alias("squared_distance")
        )

    def compute_distances(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, *features = batch.columns
            whitened = (np.column_stack(features) - mean) @ whitening
            yield pa.record_batch(
                {"transaction_id": ids, "squared_distance": (whitened**2).sum(1)}
            )

    return features_df.mapInArrow(
        compute_distances, "transaction_id string, squared_distance double"
    )


def _fit_whitening(df: DataFrame) -> tuple[np.ndarray, np.ndarray | None]:
    """Return the feature means and the whitening matrix (None if the covariance is singular).

    Each task computes a partial scatter matrix and Spark sums them element-wise, so only one
    28-by-28 matrix is collected to the driver.
    """
    num_features = len(FEATURES)
    count, mean, all_nonconstant = df.selectExpr(
        "count(*)",
        f"array({', '.join(f'avg({name})' for name in FEATURES)})",
        " AND ".join(f"min({name}) < max({name})" for name in FEATURES),
    ).first()
    mean = np.array(mean)
    if count <= num_features or not all_nonconstant:
        return mean, None

    def compute_partial_scatter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scatter = np.zeros((num_features, num_features))
        for batch in batches:
            deviations = np.column_stack(batch.columns) - mean
            scatter += deviations.T @ deviations
        yield pa.record_batch(
            {"cell": np.arange(scatter.size), "product": scatter.ravel()}
        )

    partials_df = df.select(*FEATURES).mapInArrow(
        compute_partial_scatter, "cell bigint, product double"
    )
    totals = [
        total
        for _, total in sorted(partials_df.groupBy("cell").sum("product").collect())
    ]
    covariance = np.reshape(totals, (num_features, num_features)) / (count - 1)
    stddev = np.sqrt(np.diag(covariance))
    if not (np.isfinite(covariance).all() and stddev.all()):
        return mean, None
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(stddev, stddev))
    if eigenvalues.min() < _SINGULAR_EIGENVALUE:
        return mean, None
    return mean, eigenvectors / np.sqrt(eigenvalues) / stddev[:, None]
