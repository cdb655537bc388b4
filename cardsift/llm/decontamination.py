"""Detect benchmark contamination in documents, tolerating word substitutions. Pure Spark SQL.

A *spaced seed* hashes the words at a mask's 1 positions and ignores those at its 0 positions. The
masks guarantee that, for any placement of substitutions in a window, at least one seed is
unaffected. Documents are joined to benchmark items on seed, and each hit is then verified by
comparing the surrounding words (its context).

Items often share a passage, such as an instruction. Each hit is therefore compared once against the
context common to all items with that seed, which matches a whole *class* of items at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.llm.bitmaps import filter_by_bitmap
from cardsift.llm.documents import row_key, text_or_empty, anti_join_keys
from cardsift.skew import repartition_small_input, join_lookup
from cardsift.sources.scratch import materialize

# Classes up to this size are expanded into items per document. Larger ones are counted in bulk.
_SMALL_CLASS_THRESHOLD = 8


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` consecutive words with at most ``substitutions`` mismatches.

    An item too short for that must match in full. Items shorter than every mask are *short* items.
    They occur in ordinary text by chance, so they count as contamination only if
    ``short_items_count`` is set.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11110111", "1110110011", "11010010111")
    short_items_count: bool = False

    def __post_init__(self) -> None:
        if any(
            mask != mask.strip("0") or set(mask) - {"0", "1"} for mask in self.masks
        ):
            raise ValueError(
                "A mask consists of ones and zeros, and starts and ends with a one."
            )
        seed_positions = [
            {shift + pos for pos, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(seed.isdisjoint(substituted) for seed in seed_positions):
                raise ValueError(
                    f"The masks would miss substitutions at {substituted}."
                )

    @property
    def min_words(self) -> int:
        return min(map(len, self.masks))

    @property
    def reach(self) -> int:
        """Maximum offset, in words, of a seed from the start of a window that contains it."""
        return self.window - self.min_words


DEFAULT_RULE = OverlapRule()


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and the overlap counts ``n_items`` and ``n_short_items``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Matching ignores case, punctuation and
    whitespace. Null or empty texts on either side never match, nor does an empty benchmark. Items
    with the same ID, including null, are counted once.
    """
    counts = materialize(
        _count_matched_items(*_find_matching_classes(docs, benchmark, rule))
    )
    doc_keys = materialize(docs.select(row_key().alias("row_key")))
    n_items = F.zeroifnull("n_items")
    n_short_items = F.zeroifnull("n_short_items")
    return join_lookup(doc_keys, counts, "row_key", "left").select(
        "row_key.doc_id",
        (n_items + n_short_items * int(rule.short_items_count) > 0).alias(
            "contaminated"
        ),
        n_items.alias("n_items"),
        n_short_items.alias("n_short_items"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Return the rows of ``docs`` that are not ``contaminated``."""
    if not rule.short_items_count:
        benchmark = benchmark.where(F.size(_words(text_or_empty())) >= rule.min_words)
    matches, _ = _find_matching_classes(docs, benchmark, rule)
    return anti_join_keys(docs, materialize(matches.select("row_key").distinct()))


def _find_matching_classes(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> tuple[DataFrame, DataFrame]:
    """Return the (``row_key``, ``class``) matches and the (``class``, ``item``) memberships.

    A matched document overlaps every item in the class. Document seeds are generated and
    prefiltered with a bitmap during the scan, so only candidate seeds and their context words
    reach the join.
    """
    index, short_lengths = _build_seed_index(benchmark, rule)
    key = ["seed", "needed"]
    by_seed = _classes(index, key)
    by_context = _classes(index, [*key, "expected"])
    words = [F.col("expected")[pos] for pos in range(rule.reach + rule.window)]
    shared = (
        F.when((F.min(w) == F.max(w)) & F.bool_and(w.isNotNull()), F.min(w))
        for w in words
    )
    contexts = by_context.drop("item").distinct()
    common = contexts.groupBy(key).agg(
        F.array(*shared).alias("expected"), F.count("*").alias("n")
    )
    common = materialize(common.join(by_seed.drop("item").distinct(), key))

    texts = repartition_small_input(
        docs.select(row_key().alias("row_key"), text_or_empty().alias("text")), docs
    )
    candidates = filter_by_bitmap(
        _generate_seeds(texts, rule, short_lengths), common, F.col("seed")
    )
    hits = materialize(
        candidates.select("seed", "row_key", _seed_context(rule).alias("found"))
    )
    is_overlap = _most_matches(rule) >= F.col("needed")
    compared = join_lookup(hits, common, "seed").withColumn("is_overlap", is_overlap)
    recheck_cols = (
        F.when(~F.col("is_overlap"), F.col(c)).alias(c) for c in ("found", "expected")
    )
    compared = compared.where("is_overlap OR n > 1").select(
        "row_key", "class", *key, *recheck_cols
    )
    compared = materialize(compared)
    matched = compared.where("found IS NULL").select("row_key", "class").distinct()

    # If the common context is not enough, a hit must also match a word on which the items differ.
    unresolved = compared.where("found IS NOT NULL").join(
        matched, matched.columns, "left_anti"
    )
    doc_words = unresolved.select("*", F.posexplode("found").alias("at", "word"))
    doc_words = doc_words.where("expected[at] IS NULL").select(
        "row_key", "found", *key, "at", "word"
    )
    item_words = contexts.select("*", F.posexplode("expected").alias("at", "word"))
    joined = join_lookup(
        materialize(doc_words), item_words, [*key, "at", "word"], fan_out=len(words)
    )
    matches = matched.union(joined.where(is_overlap).select(matched.columns)).distinct()
    members = (
        by_seed.select("class", "item")
        .union(by_context.select("class", "item"))
        .distinct()
    )
    return matches, members


def _build_seed_index(
    benchmark: DataFrame, rule: OverlapRule
) -> tuple[DataFrame, list[int]]:
    """Return the benchmark's seed index and the distinct word counts of its short items.

    Each row has a ``seed``, its ``item``, the ``expected`` context and the match count ``needed``.
    """
    items = benchmark.select("item_id", text_or_empty().alias("text"))
    lengths = items.select(F.size(_words(F.col("text"))).alias("n")).distinct()
    short_lengths = [
        n for (n,) in lengths.where(f"n BETWEEN 1 AND {rule.min_words - 1}").collect()
    ]
    is_short = F.col("n_words") < rule.min_words
    seeds = _generate_seeds(items, rule, short_lengths)
    seeds = seeds.where(
        F.col("whole") == F.when(is_short, F.col("n_words")).otherwise(0)
    )
    index = seeds.where(~is_short | (F.col("at") == 0)).select(
        "seed",
        F.struct("item_id", is_short.alias("is_short")).alias("item"),
        F.least(F.col("n_words"), F.lit(rule.window - rule.substitutions)).alias(
            "needed"
        ),
        _seed_context(rule).alias("expected"),
    )
    return materialize(index), short_lengths


def _classes(index: DataFrame, key: list[str]) -> DataFrame:
    """Label each distinct (``key``, ``item``) with a ``class`` identifying the key's item set."""
    members = index.select(*key, "item").distinct()
    digest = F.bit_xor(F.xxhash64(F.to_json("item"))).alias("name")
    classes = members.groupBy(key).agg(
        F.struct(digest, F.count("*").alias("size")).alias("class")
    )
    return materialize(members.join(classes, key))


def _count_matched_items(matches: DataFrame, members: DataFrame) -> DataFrame:
    """Count the distinct regular and short items across each document's matched classes.

    The union of large classes is computed once per distinct combination, not once per document.
    """
    matches = materialize(matches)
    members = materialize(members)
    is_large = F.col("class.size") > _SMALL_CLASS_THRESHOLD
    large_classes = F.sort_array(F.collect_set(F.when(is_large, F.col("class")))).alias(
        "large"
    )
    docs = materialize(matches.groupBy("row_key").agg(large_classes))
    class_sets = docs.select("large").distinct().withColumn("class", F.explode("large"))
    unions = materialize(
        class_sets.join(members, "class").select("large", "item").distinct()
    )
    expanded = join_lookup(matches.where(~is_large), members.where(~is_large), "class")
    expanded = materialize(
        expanded.select("row_key", "item").distinct().join(docs, "row_key")
    )

    def count_items(items: DataFrame, group_col: str) -> DataFrame:
        is_short = F.col("item.is_short")
        return items.groupBy(group_col).agg(
            F.count_if(~is_short).alias("n_items"),
            F.count_if(is_short).alias("n_short_items"),
        )

    small_counts = count_items(
        join_lookup(expanded, unions, unions.columns, "left_anti"), "row_key"
    )
    large_counts = join_lookup(docs, count_items(unions, "large"), "large").select(
        small_counts.columns
    )
    totals = (F.sum(name).alias(name) for name in small_counts.columns[1:])
    return large_counts.union(small_counts).groupBy("row_key").agg(*totals)


def _most_matches(rule: OverlapRule) -> Column:
    """Return the maximum positional matches between ``found`` and ``expected`` in any window."""
    masks = [((1 << rule.window) - 1) << shift for shift in range(rule.reach + 1)]
    return F.aggregate(
        F.zip_with("found", "expected", lambda left, right: left == right),
        F.lit(0).cast("long"),
        lambda acc, is_match: 2 * acc + F.when(is_match, 1).otherwise(0),
        lambda acc: F.array_max(
            F.array(*(F.bit_count(acc.bitwiseAND(mask)) for mask in masks))
        ),
    )


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}\p{M}]+"), "")


def _generate_seeds(
    texts: DataFrame, rule: OverlapRule, short_lengths: Sequence[int]
) -> DataFrame:
    """Generate one ``seed`` row per mask and word position ``at``, keeping the text's word hashes.

    Each value in ``short_lengths`` adds a contiguous mask whose seeds have ``whole`` set to that
    length; for all other seeds it is 0. The hashes are padded with nulls, which never compare
    equal, so that windows can extend past either end of the text.
    """

    def null_padding(length: int) -> Column:
        return F.array_repeat(F.lit(None).cast("long"), length)

    hashes = F.transform(_words(F.col("text")), lambda word: F.xxhash64(word))
    padded = texts.withColumn(
        "hashes", F.concat(null_padding(rule.reach), hashes, null_padding(rule.window))
    )
    n_words = F.size("hashes") - rule.reach - rule.window
    min_length = min(short_lengths, default=rule.min_words)
    starts = F.when(n_words >= min_length, F.sequence(F.lit(0), n_words - min_length))
    exploded = padded.select(
        "*", n_words.alias("n_words"), F.explode(starts).alias("at")
    )

    def get_word_hash(offset: int) -> Column:
        return F.col("hashes")[F.col("at") + (rule.reach + offset)]

    masks = [
        *((mask, 0) for mask in rule.masks),
        *(("1" * n, n) for n in short_lengths),
    ]
    stack_args = []
    for mask_id, (mask, short_length) in enumerate(masks):
        word_hashes = (get_word_hash(pos) for pos, bit in enumerate(mask) if bit == "1")
        stack_args += [F.xxhash64(F.lit(mask_id), *word_hashes), F.lit(short_length)]
    return exploded.select(
        "*", F.stack(F.lit(len(masks)), *stack_args).alias("seed", "whole")
    )


def _seed_context(rule: OverlapRule) -> Column:
    """Return the slice of word hashes covering every window that can contain the seed."""
    return F.slice("hashes", F.col("at") + 1, rule.reach + rule.window)
