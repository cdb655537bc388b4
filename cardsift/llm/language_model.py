"""Score documents with a small causal self-attention model trained on the corpus.

Texts are never shuffled. A single scan materializes their subword IDs along with the word
baseline's inputs. Training runs for one epoch, split into a few phases: each task updates the
phase's initial weights on its own partition, and the results are averaged. Tasks exchange only
fixed, model-sized arrays.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.llm.attention import Adagrad, Weights, Windows
from cardsift.llm.documents import row_key, text_or_empty
from cardsift.llm.ragged import Ragged, lengths_to_offsets
from cardsift.llm.subwords import JsonTokenizer
from cardsift.llm.tasks import map_column, slice_batches, sum_partitions
from cardsift.llm.word_baseline import (
    LOOKUP_SCHEMA,
    SLICE_BYTES,
    WordBaseline,
    TokenizedTexts,
    fit_baseline,
)
from cardsift.sources.scratch import materialize
from cardsift.workers import RecordBatches


class TrainingPhase(NamedTuple):
    """A phase's number of training data hash buckets (``parts``) and learning rate (``rate``)."""

    parts: int
    rate: float


@dataclass(frozen=True)
class LanguageModelSettings:
    width: int = 16
    classes: int = 64
    context: int = 32
    # When scoring, each window repeats this many tokens from the previous one as context only.
    overlap: int = 8
    windows_per_batch: int = 64
    # Run short phases first so that tasks share a representation before training longer in isolation.
    phases: tuple[TrainingPhase, ...] = (
        TrainingPhase(1, 0.15),
        TrainingPhase(3, 0.1),
        TrainingPhase(12, 0.06),
    )
    # Averaging gains little from tasks that took few steps, so smaller partitions are coalesced.
    min_tokens_per_task: int = 1_000_000
    seed: int = 11


DEFAULT_SETTINGS = LanguageModelSettings()


class EncodedCorpus(NamedTuple):
    """Materialized ``rows`` (``row_key``, ``held_out``, ``ids``) and the vocabulary, indexed by ID.

    The last ID is the end-of-sequence (EOS) token appended to every text. Each row also has a
    unique ``row`` ID and the ``baseline``'s lookup columns.
    """

    rows: DataFrame
    pieces: list[str]
    baseline: WordBaseline

    @property
    def id_type(self) -> np.dtype:
        return np.min_scalar_type(len(self.pieces))


class LanguageModel(NamedTuple):
    weights: Weights
    token_classes: np.ndarray
    log_shares_of_class: np.ndarray
    settings: LanguageModelSettings

    def log10_probabilities(self, ids: Ragged) -> np.ndarray:
        """Return the log10 probability of each sequence, including its EOS token."""
        windows = Windows.over(ids, self.settings.context, self.settings.overlap)
        window_log_probs = np.empty(len(windows.starts))
        for first_scored in np.unique(windows.first):
            indices = np.flatnonzero(windows.first == first_scored)
            batch_size = self.settings.windows_per_batch
            for batch_indices in np.split(
                indices, range(batch_size, len(indices), batch_size)
            ):
                inputs, targets, mask = windows.batch(batch_indices)
                targets = targets[:, first_scored:]
                log_probs = self.weights.log_probabilities(
                    inputs, self.token_classes.take(targets)
                )
                log_probs += self.log_shares_of_class.take(targets)
                window_log_probs[batch_indices] = (
                    log_probs * mask[:, first_scored:]
                ).sum(axis=1)
        return np.bincount(windows.rows, window_log_probs) / math.log(10)


def encode_corpus(
    docs: DataFrame,
    tokenizer_file: str,
    held_out: Column,
    baseline: WordBaseline | None = None,
) -> EncodedCorpus:
    """Lowercase ASCII letters and encode each text word by word.

    ``held_out`` rows are excluded from training. By default, ``baseline`` is fitted on the rest.
    """
    baseline = baseline or fit_baseline(docs.where(~held_out))
    tokenizer = JsonTokenizer(tokenizer_file)
    baseline_lookup = baseline.look_up
    id_to_piece = {id_: piece for piece, id_ in tokenizer.library.get_vocab().items()}
    pieces = [id_to_piece.get(id_, "") for id_ in range(max(id_to_piece) + 2)]
    eos_id = len(pieces) - 1
    id_type = np.min_scalar_type(len(pieces))
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        words = TokenizedTexts.of(texts)
        encoded_words = broadcast_tokenizer.value.encode(
            _pretokenize_words(words.distinct)
        ).to_binary(id_type)
        ids, word_offsets = Ragged.from_binary(
            encoded_words.take(words.texts.values), id_type
        )
        ids_with_eos = Ragged(ids, word_offsets[words.texts.offsets]).ending_with(
            eos_id
        )
        return [ids_with_eos.to_binary(), *baseline_lookup(words)]

    texts = docs.select(
        row_key().alias("row_key"),
        held_out.alias("held_out"),
        text_or_empty().alias("text"),
    )
    rows = map_column(
        texts, "text", encode_batch, f"ids binary, {LOOKUP_SCHEMA}", SLICE_BYTES
    )
    rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()))
    return EncodedCorpus(rows, pieces, baseline)


def fit_language_model(
    corpus: EncodedCorpus, settings: LanguageModelSettings = DEFAULT_SETTINGS
) -> LanguageModel:
    """Train on all rows that aren't held out. With no training rows, the distribution is uniform.

    As with any parallel gradient descent, the weights depend on how the rows are partitioned: the
    model learns more from larger partitions.
    """
    training_rows = corpus.rows.where(~F.col("held_out"))
    vocab_size = len(corpus.pieces)
    id_type = corpus.id_type

    def count_tokens(batches: RecordBatches) -> np.ndarray:
        counts = np.zeros(vocab_size, np.int64)
        for batch in slice_batches(batches, "ids"):
            ids = Ragged.from_binary(batch["ids"], id_type)
            counts += np.bincount(ids.values, minlength=vocab_size)
        return counts

    counts = sum_partitions(training_rows.select("ids"), count_tokens) + 1
    classes = _build_alphabetical_classes(corpus.pieces, counts, settings.classes)
    class_counts = np.bincount(classes, counts)
    weights = Weights.initial(
        vocab_size,
        class_counts / counts.sum(),
        settings.context,
        settings.width,
        settings.seed,
    )
    within_class_log_probs = np.log(counts / class_counts[classes]).astype(np.float32)
    model = LanguageModel(weights, classes, within_class_log_probs, settings)

    num_buckets = sum(phase.parts for phase in settings.phases)
    bucket = F.pmod(F.xxhash64("row_key"), F.lit(num_buckets))
    first_bucket = 0
    for phase in settings.phases:
        rows = training_rows.where(
            bucket.between(first_bucket, first_bucket + phase.parts - 1)
        ).select("ids")
        num_tasks = (
            (counts.sum() - vocab_size)
            * phase.parts
            // (num_buckets * settings.min_tokens_per_task)
        )
        rows = rows.coalesce(max(int(num_tasks), 1))
        model = model._replace(weights=_train(rows, id_type, model, phase.rate))
        first_bucket += phase.parts
    return model


def score_corpus(corpus: EncodedCorpus, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``held_out``, the baseline's columns and ``score`` for each row.

    The score is the log10 probability of the text and its EOS token. Every token is scored once,
    regardless of text length. An empty or null text consists of only the EOS token. Duplicate rows
    and rows with null IDs are preserved.
    """
    broadcast_model = corpus.rows.sparkSession.sparkContext.broadcast(model)
    id_type = corpus.id_type

    def score_batch(ids: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                broadcast_model.value.log10_probabilities(
                    Ragged.from_binary(ids, id_type)
                )
            )
        ]

    rows = corpus.rows.select("row", "row_key.doc_id", "held_out", "ids")
    baseline_scores = corpus.baseline.scores(corpus.rows)
    scores = map_column(rows, "ids", score_batch, "score double").join(
        baseline_scores, "row"
    )
    return scores.select(
        "doc_id", "held_out", *baseline_scores.drop("row").columns, "score"
    )


def _pretokenize_words(words: pa.Array) -> pa.Array:
    """Insert a space before each word, and between its last letter and any trailing punctuation.

    This lets a word be encoded once rather than once per punctuation mark that may follow it.
    """
    data, offsets = Ragged.from_binary(words)
    trimmed_lengths = pc.binary_length(pc.ascii_rtrim(words, ".,;:!?")).to_numpy()
    split_offsets = offsets[:-1] + trimmed_lengths
    ends_with_letter = (data[split_offsets - 1] >= ord("a")) & (
        data[split_offsets - 1] <= ord("z")
    )
    should_split = (
        (trimmed_lengths > 0) & (split_offsets < offsets[1:]) & ends_with_letter
    )
    data = np.insert(
        data, np.append(offsets[:-1], split_offsets[should_split]), ord(" ")
    )
    return Ragged(data, offsets + lengths_to_offsets(1 + should_split)).to_binary()


def _build_alphabetical_classes(
    pieces: list[str], counts: np.ndarray, max_classes: int
) -> np.ndarray:
    """Bucket alphabetically sorted tokens into classes of roughly equal frequency.

    Tokens are grouped by prefix because the context helps predict how the next token begins.
    """
    order = sorted(range(len(pieces)), key=pieces.__getitem__)
    cdf_midpoints = (np.cumsum(counts[order]) - counts[order] / 2) / counts.sum()
    classes = np.empty(len(pieces), np.int32)
    classes[order] = np.unique(
        np.floor(cdf_midpoints * max_classes), return_inverse=True
    )[1]
    return classes


def _train(
    rows: DataFrame, id_type: np.dtype, model: LanguageModel, learning_rate: float
) -> Weights:
    """Train on each partition and apply the average update, weighted by partition token count.

    Each token's embedding is weighted by that token's count in the partition instead, so that an
    update to a rare token isn't diluted by partitions that never saw it.
    """
    broadcast_model = rows.sparkSession.sparkContext.broadcast(model)
    settings = model.settings
    vocab_size = len(model.token_classes)

    def train_partition(batches: RecordBatches) -> np.ndarray:
        initial = broadcast_model.value.weights
        classes = broadcast_model.value.token_classes
        optimizer = Adagrad(initial, learning_rate)
        rng = np.random.default_rng(settings.seed)
        counts = np.zeros(vocab_size, np.float32)
        for batch in slice_batches(batches, "ids"):
            ids = Ragged.from_binary(batch["ids"], id_type)
            windows = Windows.over(ids, settings.context, overlap=0)
            order = rng.permutation(len(windows.starts))
            for offset in range(0, len(order), settings.windows_per_batch):
                inputs, targets, mask = windows.batch(
                    order[offset : offset + settings.windows_per_batch]
                )
                optimizer.step(inputs, classes.take(targets), mask)
            counts += np.bincount(ids.values, minlength=vocab_size)
        return np.append(
            (optimizer.weights.flat() - initial.flat())
            * _token_counts_per_weight(initial, counts),
            counts,
        )

    weighted_deltas, counts = np.split(
        sum_partitions(rows, train_partition), [-vocab_size]
    )
    broadcast_model.unpersist()
    initial = model.weights
    return initial.filled_from(
        initial.flat()
        + weighted_deltas / np.maximum(_token_counts_per_weight(initial, counts), 1)
    )


def _token_counts_per_weight(weights: Weights, counts: np.ndarray) -> np.ndarray:
    """Return the number of training tokens that contribute to each flattened weight."""
    totals = Weights(*(np.full_like(param, counts.sum()) for param in weights))
    return totals._replace(
        tokens=np.broadcast_to(counts[:, None], weights.tokens.shape)
    ).flat()
