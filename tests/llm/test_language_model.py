"""Tests for the attention model's numerics, distributed training, and the unigram baseline."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardsift.llm import language_model as lm
from cardsift.llm.attention import Adagrad, Weights, Windows
from cardsift.llm.queries import WORD_TOKENIZER
from cardsift.llm.ragged import Ragged
from cardsift.llm.word_baseline import fit_baseline
from tests.building import values
from tests.llm.building import (
    ascii_lower,
    make_documents_df,
    sort_nulls_first,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.llm.test_tokens import reference_token_ids

VOCABULARY, CONTEXT, END = 9, 6, 8
CLASSES = np.arange(VOCABULARY) % 3


@pytest.fixture
def weights():
    initial_weights = Weights.initial(
        VOCABULARY, np.full(3, 1 / 3), CONTEXT, width=4, seed=0
    )
    rng = np.random.default_rng(1)
    return Weights(*(rng.normal(0, 0.7, param.shape) for param in initial_weights))


def next_class_probabilities(weights, context):
    """Compute the reference forward pass for one position, without batching or masking."""
    embeddings = weights.tokens[context] + weights.positions[: len(context)]
    attention = np.exp(embeddings @ (embeddings[-1] @ weights.query))
    context_vector = attention @ embeddings / attention.sum()
    hidden = np.maximum(
        embeddings[-1] @ weights.from_token + context_vector @ weights.from_context, 0
    )
    exp_logits = np.exp(hidden @ weights.output + weights.output_bias)
    return exp_logits / exp_logits.sum()


def test_windows_score_each_token_once_with_causal_context(weights):
    rng = random.Random(0)
    rows = [[*rng.choices(range(END), k=length), END] for length in range(25)]
    settings = lm.LanguageModelSettings(context=CONTEXT, overlap=2, windows_per_batch=5)
    model = lm.LanguageModel(
        weights, CLASSES, np.full(VOCABULARY, math.log(1 / 3)), settings
    )

    def reference_score(row):
        total = 0
        for i, token in enumerate(row):
            start = max(0, (i - 2) // 4 * 4)
            context = [END, *row][start : i + 1]
            total += math.log10(
                next_class_probabilities(weights, context)[CLASSES[token]] / 3
            )
        return total

    scores = model.log10_probabilities(Ragged.from_lists(rows, np.uint8))
    assert scores == pytest.approx([reference_score(row) for row in rows])


def test_gradients_match_finite_differences(weights):
    ids = Ragged.from_lists([[1, 2, 1, 3, 1, 5, 6, 2, END], [4, END]], np.uint8)
    inputs, targets, loss_mask = Windows.over(ids, CONTEXT, overlap=0).batch(
        slice(None)
    )

    def loss(params):
        log_probs = weights.filled_from(params).log_probabilities(
            inputs, CLASSES[targets]
        )
        return -(log_probs * loss_mask).sum()

    seen_ids, gradients = weights.gradients(inputs, CLASSES[targets], loss_mask)
    token_gradients = np.zeros_like(weights.tokens)
    token_gradients[seen_ids] = gradients.tokens
    params = weights.flat()
    numerical_gradients = [
        (loss(params + step) - loss(params - step)) / 2e-6
        for step in 1e-6 * np.eye(len(params))
    ]
    assert gradients._replace(tokens=token_gradients).flat() == pytest.approx(
        numerical_gradients, abs=1e-5
    )


def test_adagrad_step_applies_gradient_and_skips_unseen_tokens(weights):
    ids = Ragged.from_lists([[1, 2, 1, END]], np.uint8)
    inputs, targets, loss_mask = Windows.over(ids, CONTEXT, overlap=0).batch(
        slice(None)
    )
    seen_ids, gradients = weights.gradients(inputs, CLASSES[targets], loss_mask)
    token_gradients = np.zeros_like(weights.tokens)
    token_gradients[seen_ids] = gradients.tokens
    flat_gradients = gradients._replace(tokens=token_gradients).flat()

    optimizer = Adagrad(weights, rate=0.1)
    optimizer.step(inputs, CLASSES[targets], loss_mask)
    update = optimizer.weights.flat() - weights.flat()
    assert update == pytest.approx(
        -0.1 * flat_gradients / np.sqrt(1 + flat_gradients**2)
    )


def test_encoding_matches_reference_tokenizer_without_shuffle(spark, stored_plans):
    rows = [
        *make_edge_case_rows(),
        (99, "Ends, it's... (so). É. ?! x.y, 1, 'd; a<|endoftext|>!"),
    ]
    corpus = lm.encode_corpus(
        make_documents_df(spark, rows), WORD_TOKENIZER, F.lit(False)
    )
    actual = values(corpus.rows, "row_key.doc_id", "ids")
    eos_id = len(corpus.pieces) - 1
    expected_ids = [
        (n, [*reference_token_ids(WORD_TOKENIZER, ascii_lower(text)), eos_id])
        for n, text in rows
    ]
    assert actual == sort_nulls_first(
        (n, np.array(row, corpus.id_type).tobytes()) for n, row in expected_ids
    )
    assert "RoundRobinPartitioning" not in "".join(stored_plans)


def test_perplexity_is_stable_across_partition_counts(spark, sample_folder):
    docs = spark.read.parquet(f"{sample_folder}/documents.parquet")
    corpus = lm.encode_corpus(docs, WORD_TOKENIZER, F.col("doc_id") % 7 == 0)
    held_out_ids = corpus.rows.where("held_out").toArrow()["ids"].combine_chunks()
    held_out_ids = Ragged.from_binary(held_out_ids, corpus.id_type)

    def compute_perplexity(num_partitions, settings=lm.DEFAULT_SETTINGS):
        repartitioned = corpus._replace(rows=corpus.rows.repartition(num_partitions))
        scores = lm.fit_language_model(repartitioned, settings).log10_probabilities(
            held_out_ids
        )
        return 10 ** (-scores.sum() / len(held_out_ids.values))

    reference_perplexity = compute_perplexity(4)
    assert compute_perplexity(64) == pytest.approx(reference_perplexity, rel=0.1)
    assert reference_perplexity < 0.6 * compute_perplexity(
        1, lm.LanguageModelSettings(phases=())
    )


def test_model_learns_word_order_without_held_out_leakage(spark):
    words = (
        "the quick brown fox jumps over a lazy dog and runs into this dark wood".split()
    )
    ordered = words * 4
    shuffled = random.Random(0).sample(words * 4, len(words) * 4)
    train_rows = [(100 + n, " ".join((words * 40)[n % 15 :])) for n in range(400)]
    held_out_rows = [
        *make_edge_case_rows(),
        (50, " ".join(ordered)),
        (51, " ".join(shuffled)),
        (52, "zebra " * 60),
    ]
    is_held_out = F.expr("(doc_id >= 100) IS NOT TRUE")
    corpus = lm.encode_corpus(
        make_documents_df(spark, train_rows + held_out_rows),
        WORD_TOKENIZER,
        is_held_out,
    )
    model = lm.fit_language_model(corpus, lm.LanguageModelSettings(windows_per_batch=8))

    class_prob_sums = np.bincount(
        model.token_classes, np.exp(model.log_shares_of_class)
    )
    assert class_prob_sums == pytest.approx(1, abs=1e-3)
    scores_df = (
        lm.score_corpus(corpus, model).where("held_out").select("doc_id", "score")
    )
    scores = values(scores_df, "doc_id", "score")
    assert [row[0] for row in scores] == [
        row[0] for row in sort_nulls_first(held_out_rows)
    ]
    assert all(-math.inf < score < 0 for _, score in scores)
    scores = dict(scores)
    assert scores[-2] == scores[-1]
    assert scores[50] > -15 and scores[51] < -80 and scores[52] < -250


@pytest.mark.parametrize(
    ("budget", "training_below"), [(0, 105), (600, 105), (1 << 24, 105), (0, -9)]
)
def test_baseline_matches_formula_for_any_broadcast_budget(
    spark, budget, training_below
):
    rows = [
        *make_edge_case_rows(),
        *((100 + n, generate_text(n).title()) for n in range(10)),
    ]

    def tokenize(text):
        return [*split_words(ascii_lower(text)), None]

    train_texts = [text for doc_id, text in rows if (doc_id or 0) < training_below]
    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total()
    expected = sort_nulls_first(
        (
            doc_id,
            len(tokenize(text)),
            sum(token in counts for token in tokenize(text)),
            total,
            sum(
                math.log10((counts[t] + 1) / (total + len(counts) + 1))
                for t in tokenize(text)
            ),
        )
        for doc_id, text in rows
    )
    is_held_out = F.zeroifnull("doc_id") >= training_below
    docs = make_documents_df(spark, rows)
    baseline = fit_baseline(docs.where(~is_held_out), budget)
    corpus = lm.encode_corpus(docs, WORD_TOKENIZER, is_held_out, baseline)
    scores_df = lm.score_corpus(
        corpus, lm.fit_language_model(corpus, lm.LanguageModelSettings(phases=()))
    )
    actual = values(
        scores_df, "doc_id", "n_tokens", "n_known", "train_tokens", "base_score"
    )
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4] for row in actual] == pytest.approx([row[4] for row in expected])
