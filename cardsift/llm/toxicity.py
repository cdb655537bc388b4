"""A toxicity classifier over character n-grams, scaled by naive Bayes log-count ratios.

Follows Wang and Manning (2012). Each feature's value is the log-likelihood ratio of its n-gram in
toxic versus clean texts, so the regularised linear model favours discriminative n-grams and ignores
the rest. Features record presence rather than frequency, so an insult has the same weight
regardless of document length.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.llm.documents import text_or_empty
from cardsift.llm.logistic import fit_logistic, sigmoid
from cardsift.llm.ragged import Ragged, lengths_to_offsets, run_starts
from cardsift.llm.tasks import map_column, slice_batches, sum_partitions
from cardsift.skew import repartition_small_input
from cardsift.sources.scratch import materialize
from cardsift.workers import RecordBatches, map_batches

# Sizes are in UTF-8 bytes, so an accented letter counts twice. At most 8 bytes fit in a uint64.
NGRAM_SIZES = (4, 6, 8)
_BUCKET_BITS = 22
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)
_FAMILY_SHINGLE_WORDS = 5
# Minimum Jaccard similarity of shingle sets for two texts to be near-duplicates.
_NEAR_DUPLICATE_THRESHOLD = 0.5
# Larger families (MinHash buckets) are salted into groups of about this size for deduplication.
_FAMILY_PART_TEXTS = 64
_FAMILY_SLICE_BYTES = 16 << 20
_FAMILY_ORDER = ("toxic", "family", "text")


@dataclass(frozen=True)
class Training:
    # Maximum number of labelled documents to train on, sampled by the hash of their ID.
    max_examples: int = 50_000
    # Minimum log-likelihood ratio, against chance, of an n-gram's association with either label.
    min_evidence: float = 8.0
    # Pseudocount added to each n-gram, split between the labels in proportion to class size.
    smoothing: float = 2.0
    penalty: float = 1.0
    # Target feature values per task. Larger inputs are split across tasks and the models averaged.
    values_per_task: int = 20_000_000


DEFAULT_TRAINING = Training()


class ToxicityModel(NamedTuple):
    """The hash buckets of the selected n-grams and their log-odds contributions."""

    buckets: np.ndarray
    effects: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        features = _extract_features(texts, self.buckets)
        margins = Ragged(self.effects[features.values], features.offsets).sums(
            np.float64
        )
        return sigmoid(margins + self.intercept)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: Training = DEFAULT_TRAINING
) -> ToxicityModel:
    """Train on the documents that appear in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Null labels are skipped, and a document with both labels is an example of each. Exact and
    near-duplicates count as one example, so they don't inflate the evidence for their n-grams. With
    no labels, or only clean ones, every text scores 0.
    """
    examples = _sample_examples(docs, labels, config.max_examples)

    def count_doc_frequencies(batches: RecordBatches) -> np.ndarray:
        """Count the texts containing each bucket, per label. The last column counts all texts."""
        counts = np.zeros(
            (2, (1 << _BUCKET_BITS) + 1), np.min_scalar_type(config.max_examples)
        )
        for batch in slice_batches(batches, "text"):
            for row in batch.to_pylist():
                counts[row["toxic"], np.append(_ngram_buckets(row["text"]), -1)] += 1
        return counts

    counts = sum_partitions(examples, count_doc_frequencies, mostly_zero=True)
    sizes = counts[:, -1].astype(np.int64)
    if not sizes.all():
        return ToxicityModel(
            np.zeros(0, int), np.zeros(0), np.inf if sizes[1] else -np.inf
        )
    buckets, log_ratios = _select_discriminative_ngrams(counts[:, :-1], sizes, config)

    def encode_features(texts: pa.Array) -> list[pa.Array]:
        return [_extract_features(texts, buckets).to_binary()]

    def fit_partition(batches: RecordBatches) -> np.ndarray:
        """Return ``[*effects, intercept, 1]`` times the example count, for weighted averaging."""
        if not (batches := list(filter(len, batches))):
            return np.zeros(len(buckets) + 2)
        batch = pa.concat_batches(batches)
        features = Ragged.from_binary(batch["features"], _feature_dtype(buckets))
        penalty = config.penalty * len(batch) / sizes.sum()
        effects, intercept = fit_logistic(
            features, batch["toxic"].to_numpy(), log_ratios, penalty
        )
        return len(batch) * np.append(effects, [intercept, 1])

    n_tasks = math.ceil(max(counts[:, buckets].sum(), 1) / config.values_per_task)
    encoded = map_column(
        examples, "text", encode_features, "features binary"
    ).repartition(n_tasks)
    total = sum_partitions(encoded, fit_partition, n_tasks)
    return ToxicityModel(buckets, total[:-2] / total[-1], total[-2] / total[-1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` in [0, 1]. Empty or null texts use only the intercept."""
    texts = repartition_small_input(
        docs.select("doc_id", text_or_empty().alias("text")), read_from=docs
    )
    return map_column(
        texts, "text", lambda batch: [pa.array(model.scores(batch))], "score double"
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows that score below ``threshold``, filtering during the scan."""

    def filter_batches(batches: RecordBatches) -> RecordBatches:
        for batch in slice_batches(batches, "text"):
            yield batch.filter(model.scores(batch["text"].fill_null("")) < threshold)

    return map_batches(repartition_small_input(docs), filter_batches, docs.schema)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Materialize a sample of ``text`` and ``toxic``, dropping near-duplicates within each label."""
    valid_labels = labels.where(F.col("toxic").isin(0, 1)).join(
        docs, "doc_id", "left_semi"
    )
    sample = valid_labels.select("doc_id", F.col("toxic").cast("int"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "toxic").limit(max_examples)
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sample), "doc_id"
    )

    hashed = materialize(
        map_batches(texts, _assign_families, "toxic int, text string, family long")
    )
    hot_keys = (
        hashed.groupBy("toxic", "family")
        .count()
        .where(F.col("count") > _FAMILY_PART_TEXTS)
    )
    salt = F.pmod(F.xxhash64("text"), F.ceil(F.col("count") / _FAMILY_PART_TEXTS))
    salted = hashed.join(F.broadcast(hot_keys), ["toxic", "family"], "left")
    salted = salted.withColumn("family", F.xxhash64("family", salt)).drop("count")
    ordered = salted.repartition("toxic", "family").sortWithinPartitions(*_FAMILY_ORDER)
    return materialize(
        map_batches(ordered, _drop_near_duplicates, ordered.schema).drop("family")
    )


def _assign_families(batches: RecordBatches) -> RecordBatches:
    """Add each text's MinHash as ``family``, deduplicating map-side to avoid shuffle skew."""
    for batch in slice_batches(batches, "text", _FAMILY_SLICE_BYTES):
        minhashes = pa.array(map(_minhash, batch["text"].to_pylist()), pa.int64())
        hashed = batch.select(["toxic", "text"]).append_column("family", minhashes)
        ordered = hashed.sort_by([(name, "ascending") for name in _FAMILY_ORDER])
        yield from _drop_near_duplicates(iter([ordered]))


def _drop_near_duplicates(batches: RecordBatches) -> RecordBatches:
    """Drop near-duplicates within each label and family. The input must be sorted by both.

    Each text is compared only with the first retained text containing each of its shingles. This
    avoids quadratic work when many texts share a line.
    """
    current_key, unique_texts, shingle_index = None, [], {}

    def add_if_unique(row: dict) -> bool:
        nonlocal current_key, unique_texts, shingle_index
        if (key := (row["toxic"], row["family"])) != current_key:
            current_key, unique_texts, shingle_index = key, [row["text"]], {}
            return True
        shingle_index = shingle_index or dict.fromkeys(
            _hash_shingles(unique_texts[0]), 0
        )
        shingles = _hash_shingles(row["text"])
        for i in sorted(
            {shingle_index[shingle] for shingle in shingles if shingle in shingle_index}
        ):
            candidate = _hash_shingles(unique_texts[i])
            if len(shingles & candidate) >= _NEAR_DUPLICATE_THRESHOLD * len(
                shingles | candidate
            ):
                return False
        shingle_index.update(
            dict.fromkeys(shingles.difference(shingle_index), len(unique_texts))
        )
        unique_texts.append(row["text"])
        return True

    for batch in slice_batches(batches, "text"):
        yield batch.filter(list(map(add_if_unique, batch.to_pylist())))


def _minhash(text: str) -> int:
    """Return the word-shingle MinHash. Near-duplicates very likely share it; other texts may too."""
    return min(_hash_shingles(text)) >> 1


def _hash_shingles(text: str) -> set[int]:
    words = text.lower().split()
    size = min(_FAMILY_SHINGLE_WORDS, len(words))
    shingles = map(
        " ".join, zip(*(words[offset:] for offset in range(size)), strict=False)
    )
    return set(map(xxhash.xxh64_intdigest, map(str.encode, shingles))) or {0}


def _select_discriminative_ngrams(
    counts: np.ndarray, sizes: np.ndarray, config: Training
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets significantly associated with either label, and their log-count ratios."""
    priors = (sizes / sizes.sum())[:, None]
    # Each occurrence adds at most -log(prior) to the evidence. This bound prunes most buckets.
    candidates = np.flatnonzero(-np.log(priors.ravel()) @ counts >= config.min_evidence)
    counts = counts[:, candidates].astype(np.float64)
    clean_log_prob, toxic_log_prob = np.log(
        (counts + config.smoothing * priors) / sizes[:, None]
    )
    evidence = (
        counts * np.log(np.maximum(counts, 1) / (counts.sum(axis=0) * priors))
    ).sum(axis=0)
    is_significant = evidence >= config.min_evidence
    return candidates[is_significant], (toxic_log_prob - clean_log_prob)[is_significant]


def _ngram_buckets(text: str) -> np.ndarray:
    """Return each n-gram's hash bucket, after lowercasing and replacing punctuation with spaces."""
    data = b" " + text.lower().encode().translate(_PUNCTUATION_TO_SPACE) + b" "
    byte_windows = np.ndarray(len(data), "<u8", data + bytes(7), strides=1).copy()
    ngrams = np.concatenate(
        [byte_windows[: 1 - size] & np.uint64(256**size - 1) for size in NGRAM_SIZES]
    )
    ngrams *= _GOLDEN_RATIO
    ngrams >>= np.uint64(64 - _BUCKET_BITS)
    return ngrams.view(np.int64)


def _feature_dtype(buckets: np.ndarray) -> np.dtype:
    return np.min_scalar_type(len(buckets))


def _extract_features(texts: pa.Array, buckets: np.ndarray) -> Ragged:
    """Return the features present in each text, as distinct indices into ``buckets``."""
    bucket_to_id = np.zeros(1 << _BUCKET_BITS, _feature_dtype(buckets))
    bucket_to_id[buckets] = np.arange(1, len(buckets) + 1)
    rows = []
    for text in texts.to_pylist():
        feature_ids = bucket_to_id.take(_ngram_buckets(text))
        feature_ids = np.sort(feature_ids[feature_ids > 0])
        rows.append(feature_ids[run_starts(feature_ids)] - 1)
    return Ragged(
        np.concatenate([bucket_to_id[:0], *rows]),
        lengths_to_offsets(list(map(len, rows))),
    )
