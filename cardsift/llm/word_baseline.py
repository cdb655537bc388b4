"""A word unigram model with add-one smoothing, used as a baseline for language model scores."""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cardsift.llm.documents import text_or_empty
from cardsift.llm.ragged import Ragged, lengths_to_offsets
from cardsift.llm.shingles import split_lowercase_words
from cardsift.llm.tasks import slice_batches
from cardsift.sources.scratch import materialize
from cardsift.workers import RecordBatches, map_batches

SLICE_BYTES = 8 << 20
# Output schema of ``look_up``: per-text totals for frequent words, and a list of the other words.
LOOKUP_SCHEMA = (
    "n_words long, n_frequent long, frequent_sum double, rare_words array<string>"
)

# Per-word storage overhead: a count and an offset.
_BYTES_PER_ENTRY = 12


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: the ``distinct`` words, and each text as indices into them."""

    distinct: pa.Array
    texts: Ragged

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        words, text_indices = split_lowercase_words(texts)
        encoded = words.dictionary_encode()
        lengths = np.bincount(text_indices, minlength=len(texts))
        return cls(
            encoded.dictionary,
            Ragged(encoded.indices.to_numpy(), lengths_to_offsets(lengths)),
        )


class WordBaseline(NamedTuple):
    """Materialized training word ``counts``, with totals that include end-of-text tokens (``ends``).

    ``look_up`` runs map-side during the scan and covers only the most frequent words. The remaining
    words are then joined to their counts, which keeps that join small and free of hot keys.
    """

    counts: DataFrame
    ends: int
    tokens: int
    distinct: int
    look_up: Callable[[TokenizedTexts], list[pa.Array]]

    def scores(self, lookup_results: DataFrame) -> DataFrame:
        """Return ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` for each ``row``.

        Expects materialized input. A token scores ``log10((c + 1) / (N + V + 1))``, where ``c`` is
        its count, ``N`` the number of training tokens and ``V`` the vocabulary size. Without
        training texts, all scores are 0.
        """
        rare = lookup_results.select("row", F.explode("rare_words").alias("word"))
        rare = (
            rare.join(self.counts, "word")
            .groupBy("row")
            .agg(
                F.count("*").alias("rare_known"),
                F.sum(F.log10(F.col("count") + 1)).alias("rare_sum"),
            )
        )
        n_tokens = F.col("n_words") + 1
        n_known = F.col("n_frequent") + F.zeroifnull("rare_known") + int(self.ends > 0)
        log_count_sum = (
            F.col("frequent_sum") + F.zeroifnull("rare_sum") + math.log10(self.ends + 1)
        )
        score = log_count_sum - n_tokens * math.log10(self.tokens + self.distinct + 1)
        return lookup_results.join(rare, "row", "left").select(
            "row",
            n_tokens.alias("n_tokens"),
            n_known.alias("n_known"),
            F.lit(self.tokens).cast("long").alias("train_tokens"),
            score.alias("base_score"),
        )


def fit_baseline(train_df: DataFrame, broadcast_bytes: int = 24 << 20) -> WordBaseline:
    """Fit the baseline by counting ASCII-lowercased words and one end-of-text token per text.

    An empty or null text contributes only its end token. Frequent words are broadcast, up to
    ``broadcast_bytes``.
    """
    n_texts = train_df.count()
    counts = materialize(_count_words(train_df))
    entry_bytes = F.octet_length("word") + _BYTES_PER_ENTRY
    buckets = counts.groupBy(F.floor(4 * F.log2("count"))).agg(
        F.min("count").alias("least"),
        F.count("*").alias("words"),
        F.sum("count").alias("tokens"),
        F.sum(entry_bytes).alias("bytes"),
    )
    buckets = sorted(buckets.collect(), reverse=True)
    n_tokens = sum(bucket.tokens for bucket in buckets) + n_texts
    vocab_size = sum(bucket.words for bucket in buckets) + (n_texts > 0)
    frequent_words = counts.where(
        F.col("count") >= _min_count_for_budget(buckets, broadcast_bytes)
    )
    return WordBaseline(
        counts, n_texts, n_tokens, vocab_size, _make_word_lookup(frequent_words)
    )


def _count_words(docs: DataFrame) -> DataFrame:
    def count(batches: RecordBatches) -> RecordBatches:
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            word_counts = split_lowercase_words(batch["text"])[0].value_counts()
            yield pa.record_batch(word_counts.flatten(), names=["word", "count"])

    partial = map_batches(
        docs.select(text_or_empty().alias("text")), count, "word string, count long"
    )
    return partial.groupBy("word").agg(F.sum("count").alias("count"))


def _min_count_for_budget(buckets: list[Row], budget_bytes: int) -> float:
    """Return the lowest count threshold such that all words at or above it fit in the budget."""
    min_count = math.inf
    for bucket in buckets:
        budget_bytes -= bucket.bytes
        if budget_bytes < 0:
            break
        min_count = bucket.least
    return min_count


def _make_word_lookup(
    frequent_words: DataFrame,
) -> Callable[[TokenizedTexts], list[pa.Array]]:
    table = frequent_words.toArrow()
    vocab = table["word"].combine_chunks(), np.log10(table["count"].to_numpy() + 1.0)
    vocab_bc = frequent_words.sparkSession.sparkContext.broadcast(vocab)

    def look_up(tokenized: TokenizedTexts) -> list[pa.Array]:
        (vocab_words, vocab_log_counts), (word_ids, offsets) = (
            vocab_bc.value,
            tokenized.texts,
        )
        indices = (
            pc.index_in(vocab_words, value_set=tokenized.distinct)
            .fill_null(-1)
            .to_numpy()
        )
        log_counts = np.zeros(len(tokenized.distinct))
        log_counts[indices[indices >= 0]] = vocab_log_counts[indices >= 0]
        log_counts = log_counts[word_ids]
        n_words = tokenized.texts.lengths
        n_rare = Ragged(log_counts == 0, offsets).sums()
        rare_words = tokenized.distinct.take(word_ids[log_counts == 0])
        sums = map(
            pa.array,
            (n_words, n_words - n_rare, Ragged(log_counts, offsets).sums(np.float64)),
        )
        return [*sums, pa.ListArray.from_arrays(lengths_to_offsets(n_rare), rare_words)]

    return look_up
