"""Tests for the toxicity and quality classifiers on held-out documents."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from cardsift.llm import quality_classifier as quality
from cardsift.llm import toxicity
from cardsift.llm.logistic import fit_logistic, sigmoid
from cardsift.llm.ragged import Ragged
from tests.building import values
from tests.llm.building import (
    ascii_lower,
    make_documents_df,
    sort_nulls_first,
    make_edge_case_rows,
    generate_text,
    split_words,
)

# Synthetic placeholders for toxic words.
TOXIC_WORDS = ("grolmp", "snärkt", "blixxer")


def make_toxic_text(seed):
    return f"{generate_text(seed, 30)} {TOXIC_WORDS[seed % 3]}, {generate_text(7_000 + seed, 30)}"


def make_low_quality_text(seed):
    text = generate_text(seed, 60 + seed % 90)
    repetitive_text = " ".join(word for word in text.split()[:12] for _ in range(9))
    return (
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        repetitive_text,
    )[seed % 3]


def make_labelled_data(spark, label_column, label_fn):
    """Build labels for 400 documents, plus a null label, null ID, duplicate row and unknown ID."""
    rows = [(1_000 + n, int(label_fn(n))) for n in range(400)]
    rows += [(1_401, None), (None, 1), rows[0], (9_999, 1)]
    return spark.createDataFrame(rows, f"doc_id long, {label_column} int")


def test_detects_toxicity_in_unseen_and_very_long_texts(spark):
    toxic = [(1_000 + n, make_toxic_text(n)) for n in range(0, 500, 5)]
    toxic += [
        (2_000, f"{generate_text(8, 20_000)} {TOXIC_WORDS[1].upper()}!"),
        (None, TOXIC_WORDS[0]),
    ]
    clean = [
        *make_edge_case_rows(),
        *((1_000 + n, generate_text(n, 60)) for n in range(500) if n % 5),
    ]
    docs = make_documents_df(spark, toxic + clean)
    model = toxicity.fit_toxicity(
        docs, make_labelled_data(spark, "toxic", lambda n: n % 5 == 0)
    )

    scores = toxicity.score_toxicity(docs, model).collect()
    assert len(scores) == len(toxic + clean) and all(
        0 <= row.score <= 1 for row in scores
    )
    flagged = sort_nulls_first([row.doc_id] for row in scores if row.score >= 0.3)
    assert flagged == sort_nulls_first(row[:1] for row in toxic)
    filtered_docs = toxicity.drop_toxic(docs, model, 0.3)
    assert filtered_docs.columns == docs.columns and values(
        filtered_docs, "doc_id", "text"
    ) == sort_nulls_first(clean)


def reference_hash_buckets(text):
    data = (
        b" "
        + re.sub(rb"[^a-z0-9\x80-\xff]", b" ", (text or "").lower().encode())
        + b" "
    )
    ngrams = {
        data[start : start + n]
        for n in toxicity.NGRAM_SIZES
        for start in range(len(data) - n + 1)
    }
    return {
        int.from_bytes(ngram, "little") * 0x9E3779B97F4A7C15 % 2**64 >> 42
        for ngram in ngrams
    }


def test_ngrams_ratios_and_scores_match_reference_implementation(spark):
    toxic_text = generate_text(1, 700)
    clean_text = generate_text(2, 9)
    rows = [
        (
            n,
            f"{toxic_text if n < 24 else clean_text} {generate_text(10 + n, 800)}",
            n < 24,
        )
        for n in range(60)
    ]
    labels = [(n, int(is_toxic)) for n, _, is_toxic in rows] + [(0, 0)]
    docs = make_documents_df(spark, [row[:2] for row in rows])
    model = toxicity.fit_toxicity(
        docs, spark.createDataFrame(labels, "doc_id long, toxic int")
    )

    bucket_sets = [reference_hash_buckets(rows[n][1]) for n, _ in labels]
    class_sizes = (37, 24)
    log_ratios = {}
    counts = Counter(
        (bucket, label)
        for doc_buckets, (_, label) in zip(bucket_sets, labels)
        for bucket in doc_buckets
    )
    for bucket in set().union(*bucket_sets):
        observed = [counts[bucket, 0], counts[bucket, 1]]
        expected = [sum(observed) * size / 61 for size in class_sizes]
        if (
            sum(
                n * math.log(n / n_expected)
                for n, n_expected in zip(observed, expected)
                if n
            )
            >= 8
        ):
            clean_rate, toxic_rate = (
                (n + 2 * size / 61) / size for n, size in zip(observed, class_sizes)
            )
            log_ratios[bucket] = math.log(toxic_rate / clean_rate)
    assert model.buckets.tolist() == sorted(log_ratios) and len(log_ratios) > 3_000
    scales = np.array([log_ratios[bucket] for bucket in model.buckets])
    assert scales.min() < 0 < scales.max()

    # Solve with Newton's method in dual form: the weights are a linear combination of the examples.
    indicators = np.array(
        [
            [bucket in doc_buckets for bucket in model.buckets.tolist()]
            for doc_buckets in bucket_sets
        ]
    )
    features = np.column_stack([indicators * scales, np.full(61, 10)])
    targets = np.array(labels)[:, 1]
    gram = features @ features.T
    dual_coefs = np.zeros(61)
    for _ in range(50):
        probabilities = sigmoid(gram @ dual_coefs)
        jacobian = (probabilities * (1 - probabilities))[:, None] * gram + np.eye(61)
        dual_coefs -= np.linalg.solve(jacobian, probabilities - targets + dual_coefs)
    fitted_weights = np.append(model.effects / scales, model.intercept / 10)
    optimal_weights = dual_coefs @ features
    assert np.linalg.norm(fitted_weights - optimal_weights) < 0.01 * np.linalg.norm(
        optimal_weights
    )

    unseen = [*make_edge_case_rows(), (50, toxic_text[:900]), (51, clean_text)]
    coefficients = dict(zip(model.buckets.tolist(), model.effects))
    margins = [
        sum(coefficients.get(bucket, 0) for bucket in reference_hash_buckets(text))
        for _, text in unseen
    ]
    scores = values(
        toxicity.score_toxicity(make_documents_df(spark, unseen), model), "score"
    )
    assert scores == pytest.approx(sorted(sigmoid(np.array(margins) + model.intercept)))


def test_training_across_multiple_tasks_preserves_predictions(spark):
    rows = [
        (1_000 + n, make_toxic_text(n) if n % 5 == 0 else generate_text(n, 60))
        for n in range(500)
    ]
    docs = make_documents_df(spark, rows)
    labels = make_labelled_data(spark, "toxic", lambda n: n % 5 == 0)
    model = toxicity.fit_toxicity(docs, labels, toxicity.Training(values_per_task=400))
    retained_ids = values(toxicity.drop_toxic(docs, model, 0.3), "doc_id")
    assert retained_ids == [1_000 + n for n in range(500) if n % 5]


def test_splitting_large_candidate_group_preserves_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "_FAMILY_PART_TEXTS", 4)
    rows = [
        (1_000 + n, f"{generate_text(900, 50)}\n{generate_text(n, 60)}")
        for n in range(400)
    ]
    labels = make_labelled_data(spark, "toxic", lambda _: False).distinct()
    assert (
        toxicity._sample_examples(make_documents_df(spark, rows), labels, 1_000).count()
        == 400
    )


def test_does_not_overfit_to_benign_text_in_toxic_near_duplicates(spark):
    rows = [
        (1_000 + n, make_toxic_text(n) if n % 5 == 0 else generate_text(n, 60))
        for n in range(250)
    ]
    rows += [
        (1_000 + n, f"{generate_text(777, 300)} {TOXIC_WORDS[0]} {n}")
        for n in range(250, 400)
    ]
    labels = make_labelled_data(spark, "toxic", lambda n: n % 5 == 0 or n >= 250)
    model = toxicity.fit_toxicity(make_documents_df(spark, rows), labels)
    assert (
        toxicity.score_toxicity(
            make_documents_df(spark, [(1, generate_text(777, 300))]), model
        ).first()[1]
        < 0.3
    )


def test_sampling_removes_only_near_duplicates_with_same_label(spark):
    shared_prefix_rows = [
        (n, f"{generate_text(900, 30)}\n{generate_text(n, 60)}", n % 2)
        for n in range(60)
    ]
    near_duplicates = [
        (100 + n, f"{generate_text(777, 300)} {n // 4}", n % 2) for n in range(20)
    ]
    docs = make_documents_df(
        spark, [row[:2] for row in shared_prefix_rows + near_duplicates]
    )
    labels = spark.createDataFrame(
        [row[::2] for row in shared_prefix_rows + near_duplicates],
        "doc_id long, toxic int",
    )
    examples = values(toxicity._sample_examples(docs, labels, 1_000), "text", "toxic")
    assert len(examples) == 62
    assert examples == sort_nulls_first(
        row[1:] for row in shared_prefix_rows + near_duplicates[:2]
    )


@pytest.mark.parametrize(("labels", "score"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)])
def test_empty_or_single_class_labels_give_constant_toxicity_score(
    spark, labels, score
):
    docs = make_documents_df(spark, [(1, "a text"), (2, None)])
    model = toxicity.fit_toxicity(
        docs, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert values(toxicity.score_toxicity(docs, model), "score") == [score, score]


def test_logistic_regression_converges_to_optimum():
    rng = np.random.default_rng(0)
    indicators = rng.random((500, 6)) < 0.3
    scales = np.arange(1.0, 7.0)
    labels = (rng.random(500) < sigmoid(indicators @ rng.normal(0, 2, 6))).astype(int)
    examples = Ragged.from_lists([np.flatnonzero(row) for row in indicators], np.uint8)
    coefficients, intercept = fit_logistic(examples, labels, scales, penalty=2.0)
    residuals = sigmoid(indicators @ coefficients + intercept) - labels
    assert residuals @ (
        indicators * scales
    ) + 2.0 * coefficients / scales == pytest.approx(0, abs=0.5)


def test_text_statistics_match_reference_implementation():
    def reference_statistics(text):
        words = split_words(ascii_lower(text))
        data = text.encode()
        lines = [line for line in text.split("\n") if split_words(line)]
        word_lengths = [len(word.encode()) for word in words]
        word_count = len(words) or 1
        trigrams = list(zip(words, words[1:], words[2:]))
        char_classes = ["[A-Z]", "[0-9]", "[.,;:]", "[!?]", "[#*$%&|<>]"]
        return [
            math.log(1 + len(words)),
            math.log(1 + sum(word_lengths) / word_count),
            sum(length <= 3 for length in word_lengths) / word_count,
            math.log(1 + len(set(words))) / math.log(1 + word_count),
            sum(word == next_word for word, next_word in pairwise(words)) / word_count,
            (len(trigrams) - len(set(trigrams))) / word_count,
            (len(lines) - len(set(lines))) / (len(lines) or 1),
            math.log(1 + len(words) / (len(lines) or 1)),
            *(
                len(re.findall(pattern, text)) / (len(data) or 1)
                for pattern in char_classes
            ),
        ]

    for text in [
        *(text or "" for _, text in make_edge_case_rows()),
        *map(make_low_quality_text, range(3)),
        "a\na\n \nb",
    ]:
        assert quality.compute_text_statistics(text.encode()) == pytest.approx(
            reference_statistics(text)
        )


def test_conflicting_labels_for_same_document_cancel_out(spark):
    statistics = quality.compute_document_statistics(
        make_documents_df(spark, [(n, generate_text(n)) for n in range(9)])
    )
    conflicting_labels = [(n, label) for n in range(9) for label in (0, 1)]
    model = quality.fit_quality(
        statistics,
        spark.createDataFrame(conflicting_labels, "doc_id long, quality int"),
    )
    assert set(values(quality.score_quality(statistics, model), "score")) == {0.5}


def test_detects_low_quality_in_unseen_texts(spark):
    rows = [
        (
            1_000 + n,
            make_low_quality_text(n) if n % 4 == 0 else generate_text(n, 40 + n),
        )
        for n in range(500)
    ]
    statistics = quality.compute_document_statistics(
        make_documents_df(spark, rows + make_edge_case_rows())
    )
    labels = make_labelled_data(spark, "quality", lambda n: n % 4 > 0)
    scores = quality.score_quality(
        statistics, quality.fit_quality(statistics, labels)
    ).collect()
    assert len(scores) == len(rows + make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scores
    )
    unseen = {row.doc_id: row.score for row in scores if (row.doc_id or 0) >= 1_400}
    assert {n: score >= 0.3 for n, score in unseen.items()} == {
        n: n % 4 > 0 for n in unseen
    }

    untrained_model = quality.fit_quality(statistics, labels.limit(0))
    assert set(values(quality.score_quality(statistics, untrained_model), "score")) == {
        0.5
    }


def test_aggregated_normal_equations_give_ridge_fit_and_calibrated_scores(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(6_000, len(quality.STATISTICS)))
    probabilities = sigmoid(3 * points[:, 0])
    targets = (rng.random(len(points)) < probabilities).astype(int)
    training_df = spark.createDataFrame(
        list(zip(range(len(points)), points.tolist(), targets.tolist())),
        "doc_id long, statistics array<double>, quality int",
    )
    statistics = training_df.drop("quality")
    model = quality.fit_quality(statistics, training_df)
    features = model.fourier(points)
    gram = features.T @ features + quality.DEFAULT_TRAINING_CONFIG.penalty * np.eye(
        features.shape[1]
    )
    assert model.weights == pytest.approx(
        np.linalg.solve(gram, features.T @ targets), abs=1e-6
    )

    squared_distances = ((points[:200] - points[200:400]) ** 2).sum(axis=1)
    kernel = np.exp(
        -squared_distances / (2 * quality.DEFAULT_TRAINING_CONFIG.bandwidth**2)
    )
    assert (
        np.abs((features[:200] * features[200:400]).sum(axis=1) - 1 - kernel).mean()
        < 0.06
    )
    scores = [
        score for _, score in sorted(quality.score_quality(statistics, model).collect())
    ]
    assert np.abs(scores - probabilities).mean() < 0.07


def test_isotonic_regression_pools_adjacent_violators():
    bins = [(1, 0.1, 0), (2, 0.4, 2), (2, 0.8, 0), (1, 0.9, 1)]
    scores, probabilities = quality.fit_isotonic_curve(bins)
    assert scores == pytest.approx([0.1, 0.3, 0.9]) and probabilities.tolist() == [
        0,
        0.5,
        1,
    ]
