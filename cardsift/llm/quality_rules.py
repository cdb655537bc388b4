"""Quality rules with adaptive thresholds per language and source, using only Spark SQL functions.

Each signal's quartiles are estimated per language and source with Spark's mergeable quantile
sketch. A document fails a rule if it falls outside its group's outlier bounds (Tukey's fences).
Unlike a fixed cutoff, this allows for long German words or a source full of formulas; unlike a
fixed percentile, it drops nothing from a group that is entirely clean.

Each bound is offset from its quartile by a multiple of the signal's *spread*, its interquartile
range (IQR). The IQR is 0 when most texts have no symbols or repetition, so the spread is floored at
the Poisson noise expected in the group's short texts at the group's own rate. No bound depends on a
fixed value.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.llm.documents import (
    WHITE_SPACE,
    row_key,
    text_or_empty,
    anti_join_keys,
    words,
)
from cardsift.skew import repartition_small_input, join_lookup
from cardsift.sources.scratch import materialize

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Sketches are merged in two stages: in up to this many salted tasks per key, then in a single task.
_MERGE_SALTS = 64


class QualitySignal(NamedTuple):
    """A count divided by the number of words. Only a ``two_sided`` signal can be too low.

    ``unit`` is the amount that each occurrence adds to the count.
    """

    name: str
    count: str
    unit: int = 1
    two_sided: bool = False

    @property
    def value(self) -> Column:
        return F.try_divide(self.count, "n_words")


@dataclass(frozen=True)
class QualityRules:
    signals: tuple[QualitySignal, ...] = (
        QualitySignal("word_length", "word_chars", two_sided=True),
        QualitySignal("symbols", "n_symbols"),
        QualitySignal("duplicate_lines", "n_dup_lines"),
        # One repetition covers two trigrams, or six words.
        QualitySignal("repeated_words", "n_repeat_words", unit=6),
    )
    # Distance from a quartile to its outlier bound, as a multiple of the spread.
    fence_spreads: float = 3.0
    # The quantile of a group's text lengths at which the Poisson noise is estimated.
    short_quantile: float = 0.05
    # Groups with fewer distinct texts fall back to language-level, then corpus-level, bounds.
    min_group_texts: int = 30
    # Sketches are exact up to this many texts; beyond that, the rank error is about 0.1%.
    sketch_size: int = 4_096
    min_words: int = 50
    max_repeat_percent: int = 50


DEFAULT_RULES = QualityRules()


def evaluate_quality(docs: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Return ``doc_id``, the ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``failed_rules``.

    Groups by ``lang`` and ``source``, treating null as a regular value. A text that is too short or
    mostly repetition is ``base_failed`` in any group, as is an empty or null text, whose counts are
    0. Bounds are inclusive. Texts are deduplicated before sketching, so many copies of one page
    cannot shift a bound, and all copies get the same result. Texts that are ``base_failed`` are
    excluded from the sketches.
    """
    evaluated = _apply_rules(docs, rules)
    return evaluated.select(
        "row_key.doc_id", *COUNT_COLUMNS, "base_failed", "kept", "failed_rules"
    )


def drop_low_quality(docs: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``."""
    key = F.struct("row_key", "group").alias("row_key")
    rejected_keys = materialize(
        _apply_rules(docs, rules).where(~F.col("kept")).select(key).distinct()
    )
    return anti_join_keys(
        docs, rejected_keys, F.struct(row_key().alias("row_key"), _group_key())
    )


def compute_quality_bounds(
    docs: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return each signal's allowed range for every ``lang`` and ``source`` with a usable text."""
    return _compute_group_bounds(_materialize_counts(docs, rules), rules).select(
        "group.*", "fences.*"
    )


def _group_key() -> Column:
    """Build a null-safe join key. Structs compare equal on null fields, so no rows are dropped."""
    return F.struct("lang", "source").alias("group")


def _apply_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    counts = _materialize_counts(docs, rules)
    counts_with_bounds = join_lookup(
        counts, materialize(_compute_group_bounds(counts, rules)), "group", "left"
    )
    violations = []
    for signal in rules.signals:
        bounds = F.col("fences")[signal.name]
        violations.append(
            F.when(~signal.value.between(bounds[0], bounds[1]), signal.name)
        )
    failed_rules = F.concat_ws(",", *violations)
    passes_rules = ~F.col("base_failed") & (failed_rules == "")
    return counts_with_bounds.withColumns(
        {"failed_rules": failed_rules, "kept": passes_rules}
    )


def _materialize_counts(docs: DataFrame, rules: QualityRules) -> DataFrame:
    is_short = F.col("n_words") < rules.min_words
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    return materialize(_count(docs)).withColumn("base_failed", is_short | is_repetitive)


def _count(docs: DataFrame) -> DataFrame:
    """Compute all counts within each document's row to avoid shuffling individual words."""
    texts = docs.select(
        row_key().alias("row_key"), _group_key(), text_or_empty().alias("text")
    )
    text_col = F.col("text")
    words_col = F.col("words")
    without_symbols = F.regexp_replace(text_col, "[#*$%&|<>]+", "")
    tokenized = repartition_small_input(texts, read_from=docs).select(
        "row_key",
        "group",
        words(text_col).alias("words"),
        F.filter(
            F.split(text_col, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]")
        ).alias("lines"),
        (F.octet_length(text_col) - F.octet_length(without_symbols)).alias("n_symbols"),
    )
    # Word trigrams are compared by 64-bit hash. Sorting makes duplicates adjacent.
    first_words = F.slice(words_col, 1, F.greatest(F.size(words_col) - 2, F.lit(0)))
    trigrams = F.transform(
        first_words,
        lambda word, pos: F.struct(
            F.xxhash64(word, words_col[pos + 1], words_col[pos + 2]).alias("hash"),
            pos.alias("at"),
        ),
    )
    sorted_trigrams = F.col("windows")
    repeated_trigrams = F.filter(
        sorted_trigrams,
        lambda trigram, index: (
            trigram["hash"] == F.get(sorted_trigrams, index - 1)["hash"]
        )
        | (trigram["hash"] == F.get(sorted_trigrams, index + 1)["hash"]),
    )
    repeated_positions = F.flatten(
        F.transform(repeated_trigrams["at"], lambda pos: F.array(pos, pos + 1, pos + 2))
    )
    counts = {
        "n_words": F.size(words_col),
        "word_chars": F.length(F.concat_ws("", words_col)),
        "n_symbols": F.col("n_symbols"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.size(F.array_distinct(repeated_positions)),
    }
    return tokenized.withColumn("windows", F.sort_array(trigrams)).select(
        "row_key",
        "group",
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def _compute_group_bounds(counts: DataFrame, rules: QualityRules) -> DataFrame:
    """Return each ``group`` with its ``fences``, the lower and upper bound for each signal."""
    metrics = {signal.name: signal.value for signal in rules.signals}
    metrics["length"] = F.col("n_words").cast("double")

    def merge_sketches(sketches: DataFrame, *keys: Column | str) -> DataFrame:
        merge_exprs = (
            F.kll_merge_agg_double(name, rules.sketch_size).alias(name)
            for name in metrics
        )
        return sketches.groupBy(*keys).agg(*merge_exprs)

    def salt(key: Column | str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(_MERGE_SALTS)).alias("salt")

    text_metrics = (
        counts.where(~F.col("base_failed"))
        .select(
            "group",
            "row_key.text_hash",
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .distinct()
        .withColumn("task", F.spark_partition_id())
    )
    sketch_exprs = (
        F.kll_sketch_agg_double(name, rules.sketch_size).alias(name) for name in metrics
    )
    group_sketches = merge_sketches(
        text_metrics.groupBy("group", salt("task")).agg(*sketch_exprs), "group"
    )
    group_sketches = materialize(
        group_sketches.withColumn("language", F.struct("group.lang"))
    )
    lang_sketches = materialize(
        merge_sketches(
            merge_sketches(group_sketches, "language", salt("group")), "language"
        )
    )
    corpus_sketches = merge_sketches(
        merge_sketches(lang_sketches, salt("language")), F.lit("all")
    )

    bounds = F.struct(
        *(_signal_bounds(signal, rules).alias(signal.name) for signal in rules.signals)
    )
    bounds_or_null = F.when(
        F.kll_sketch_get_n_double("length") >= rules.min_group_texts, bounds
    )
    corpus_bounds = corpus_sketches.select(bounds).scalar()
    return join_lookup(
        group_sketches.select("language", "group", bounds_or_null.alias("own")),
        lang_sketches.select("language", bounds_or_null.alias("of_language")),
        "language",
    ).select("group", F.coalesce("own", "of_language", corpus_bounds).alias("fences"))


def _signal_bounds(signal: QualitySignal, rules: QualityRules) -> Column:
    q1, q3 = (
        F.kll_sketch_get_quantile_double(signal.name, F.lit(q)) for q in (0.25, 0.75)
    )
    short_length = F.kll_sketch_get_quantile_double(
        "length", F.lit(rules.short_quantile)
    )
    # Standard deviation of a Poisson count, with one occurrence added to the expected count.
    noise = signal.unit * F.sqrt(1 + q3 * short_length / signal.unit) / short_length
    margin = rules.fence_spreads * F.greatest(q3 - q1, noise)
    return F.array(q1 - margin if signal.two_sided else F.lit(0.0), q3 + margin)
