"""Term distribution divergence between the sources of each language, in exact integer arithmetic.

Texts are deduplicated per language, tokenized once, and weighted by their row count in each source.
Two sources are compared only on the terms they contain: all terms absent from a source have the
same smoothed share there, so their contribution to the sum has a closed form.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsift.llm.documents import text_digest, text_or_empty
from cardsift.llm.ragged import Ragged, lengths_to_offsets, concat_ranges, run_starts
from cardsift.llm.shingles import split_lowercase_words
from cardsift.llm.tasks import chunk_by_size, slice_batches
from cardsift.operators.ordering import top_per_group
from cardsift.skew import join_lookup, get_shuffle_partitions
from cardsift.sources.scratch import materialize
from cardsift.workers import RecordBatches, map_batches

MIN_DOCUMENTS = 10
TOP_TERMS = 10
# Shares are integers in parts per billion, with additive smoothing applied to every term count.
SHARE_SCALE = 1_000_000_000
SMOOTHING = 2

# Terms consist of ASCII letters and non-ASCII characters. All other bytes map to spaces.
_TERM_BYTE_TABLE = np.array(
    [b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.uint8
)
_SLICE_BYTES = 12 << 20
# Maximum number of (term, source) pairs aggregated at once.
_MAX_USES = 3_000_000
_TERM_COUNTS_SCHEMA = (
    "lang string, term string, documents long, groups array<long>, counts array<long>"
)


def compute_source_divergence(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS
) -> DataFrame:
    """Return ``part``, ``item``, ``value`` and ``rank`` rows for each ``lang`` and ``source``.

    A language's vocabulary is the V terms that occur in at least ``min_documents`` of its
    documents. A term with ``count`` occurrences among a source's N in-vocabulary tokens has the
    share ``p = 1 + 1e9 * (count + 2) div (N + 2V)``. The chi-square distance between two shares is
    ``(p - q) ** 2 div (p + q)``.

    - In part ``pair``, the item is another source in the same language, and the value is that
      distance summed over the vocabulary.
    - In part ``term``, the items are the source's ``top_terms`` most overrepresented terms relative
      to the language as a whole.

    Rows are ranked by descending value, with ties broken by item. A null text, language or source
    is treated as an empty string, and duplicate rows are all counted. A source with no terms still
    gets its pair rows, whose values are 0 if the vocabulary is empty. Empty input returns no rows.
    """
    groups, counts = count_terms(docs, min_documents)
    groups = materialize(_with_totals(groups, counts))
    shares = join_lookup(counts, groups.drop("lang"), "group").withColumns(
        {
            "p": _scaled_share("count", "total"),
            "q": _scaled_share("lang_count", "lang_total"),
        }
    )
    order = [F.desc("value"), "item"]
    overrepresented = shares.where("p > q").select(
        "group",
        "lang",
        "source",
        F.col("term").alias("item"),
        _chi_square_term("p", "q").alias("value"),
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order))
    parts = {
        "pair": _compute_pairwise_divergence(groups, shares).withColumn("rank", rank),
        "term": top_per_group(overrepresented, ["group"], order, top_terms, "rank"),
    }
    pairs, terms = (
        df.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
        for part, df in parts.items()
    )
    return pairs.union(terms)


def count_terms(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS
) -> tuple[DataFrame, DataFrame]:
    """Return a ``group`` ID for each ``lang`` and ``source``, and the term counts of each group.

    Each in-vocabulary ``term`` has its ``count`` in the group, plus its ``lang_count`` and document
    frequency (``documents``) in the language. ``is_first`` flags one row per language and term.
    Both DataFrames are materialized.
    """
    group_cols = [
        F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source")
    ]
    texts = docs.select(
        *group_cols, text_digest().alias("digest"), text_or_empty().alias("text")
    )
    doc_counts = materialize(texts.groupBy("lang", "digest", "source").count())
    groups = doc_counts.select("lang", "source").distinct()
    groups = materialize(groups.withColumn("group", F.monotonically_increasing_id()))
    group_weights = (
        join_lookup(doc_counts, groups, ["lang", "source"])
        .groupBy("lang", "digest")
        .agg(F.collect_list(F.struct("group", "count")).alias("holders"))
    )
    # Both sides are deduplicated before the shuffle, so a heavily duplicated text causes no skew.
    distinct_texts = texts.drop("source").dropDuplicates(["lang", "digest"])
    weighted = distinct_texts.join(
        group_weights.hint("merge"), ["lang", "digest"]
    ).drop("digest")
    partial_counts = map_batches(weighted, _tally, _TERM_COUNTS_SCHEMA).repartition(
        "lang", "term"
    )

    exploded = partial_counts.select("*", F.posexplode("groups").alias("at", "group"))
    group_counts = exploded.groupBy("lang", "term", "group").agg(
        F.sum(F.col("counts")[F.col("at")]).alias("count"),
        F.sum(F.when(F.col("at") == 0, F.col("documents"))).alias("documents"),
    )
    term_window = Window.partitionBy("lang", "term")
    lang_stats = {
        "documents": F.sum("documents").over(term_window),
        "lang_count": F.sum("count").over(term_window),
        "is_first": F.col("group") == F.min("group").over(term_window),
    }
    frequent_terms = group_counts.withColumns(lang_stats).where(
        F.col("documents") >= min_documents
    )
    return groups, materialize(frequent_terms)


def _scaled_share(count: str, total: str) -> Column:
    """Return the smoothed share, scaled by ``SHARE_SCALE``.

    The product uses DECIMAL because it overflows 64 bits at about nine billion occurrences.
    """
    scaled = f"CAST({count} + {SMOOTHING} AS DECIMAL(20)) * {SHARE_SCALE}"
    return F.expr(f"1 + {scaled} div greatest({total} + {SMOOTHING} * vocabulary, 1)")


def _chi_square_term(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def _with_totals(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """Add N as ``total`` and ``lang_total``, V as ``vocabulary``, and an absent term's share."""
    group_totals = counts.groupBy("group").agg(
        F.sum("count").alias("total"), F.count_if("is_first").alias("vocabulary")
    )
    lang_window = Window.partitionBy("lang")
    lang_stats = {
        "lang_total": F.sum("total").over(lang_window),
        "vocabulary": F.sum("vocabulary").over(lang_window),
    }
    with_totals = (
        groups.join(group_totals, "group", "left").fillna(0).withColumns(lang_stats)
    )
    return with_totals.withColumn("absent", _scaled_share("0", "total"))


def _compute_pairwise_divergence(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """Return ``lang``, ``source``, the other source as ``item``, and their divergence as ``value``.

    The sum starts from a baseline that assumes every term is absent from both sources. It is then
    corrected for terms present in either source (grouped by share), and again for terms in both.
    """

    def join_other_sources(df: DataFrame) -> DataFrame:
        others = groups.selectExpr("lang", "group AS other", "absent AS other_absent")
        repartitioned = df.repartition(get_shuffle_partitions(df), "group", "p")
        return join_lookup(repartitioned, others, "lang").where("group <> other")

    absent_dist = _chi_square_term("absent", "other_absent")
    one_sided_dist = _chi_square_term("p", "other_absent")
    baseline = join_other_sources(groups.withColumn("p", F.col("absent"))).where(
        "group < other"
    )
    share_counts = join_other_sources(
        shares.groupBy("lang", "group", "absent", "p").count()
    )
    terms = shares.select("lang", "term", "group", "p", "absent")
    shared_terms = terms.join(
        terms.toDF("lang", "term", "other", "other_p", "other_absent"), ["lang", "term"]
    )
    correction = (
        _chi_square_term("p", "other_p")
        - one_sided_dist
        - _chi_square_term("absent", "other_p")
        + absent_dist
    )

    pair_key = F.least("group", "other").alias("low"), F.greatest(
        "group", "other"
    ).alias("high")
    divergences = (
        baseline.select(*pair_key, (F.col("vocabulary") * absent_dist).alias("value"))
        .union(
            share_counts.select(
                *pair_key, F.col("count") * (one_sided_dist - absent_dist)
            )
        )
        .union(shared_terms.where("group < other").select(*pair_key, correction))
        .groupBy("low", "high")
        .agg(F.sum("value").alias("value"))
        .selectExpr("stack(2, low, high, high, low) AS (group, other)", "value")
    )
    other_sources = groups.selectExpr("group AS other", "source AS item")
    return divergences.join(groups, "group").join(other_sources, "other")


def _tally(batches: RecordBatches) -> RecordBatches:
    """Count terms for each run of same-language texts. The input is sorted by language."""
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        run_ends = pc.run_end_encode(batch["lang"]).run_ends.to_pylist()
        for start, stop in zip([0, *run_ends], run_ends, strict=False):
            yield from _count_weighted_terms(batch[start:stop])


def _count_weighted_terms(batch: pa.RecordBatch) -> RecordBatches:
    """Yield partial per-group counts for each term in a batch of distinct texts."""
    content = Ragged.from_binary(batch["text"])
    normalized = (
        Ragged(_TERM_BYTE_TABLE[content.values], content.offsets)
        .to_binary()
        .view(pa.string())
    )
    words, text_ids = split_lowercase_words(normalized)
    words = words.dictionary_encode()
    term_text_keys = np.sort(
        words.indices.to_numpy().astype(np.int64) * len(batch) + text_ids
    )
    term_text_starts = run_starts(term_text_keys)
    term_ids, text_ids = np.divmod(term_text_keys[term_text_starts], len(batch))
    term_freqs = np.diff(term_text_starts, append=len(term_text_keys))

    entry_groups, doc_counts = (
        field.to_numpy() for field in batch["holders"].flatten().flatten()
    )
    groups, entry_groups = np.unique(entry_groups, return_inverse=True)
    groups_per_text = batch["holders"].value_lengths().to_numpy()
    entry_offsets = lengths_to_offsets(groups_per_text)
    for chunk in chunk_by_size(groups_per_text[text_ids], _MAX_USES):
        fan_out = groups_per_text[text_ids[chunk]]
        entry_indices = concat_ranges(entry_offsets[text_ids[chunk]], fan_out)
        keys = (
            np.repeat(term_ids[chunk], fan_out) * len(groups)
            + entry_groups[entry_indices]
        )
        order = np.argsort(keys)
        keys = keys[order]
        weights = doc_counts[entry_indices[order]]
        key_starts = run_starts(keys)
        key_terms, key_groups = np.divmod(keys[key_starts], len(groups))
        counts = np.add.reduceat(
            np.repeat(term_freqs[chunk], fan_out)[order] * weights, key_starts
        )
        term_starts = run_starts(key_terms)
        offsets = np.append(term_starts, len(key_starts))
        yield pa.record_batch(
            {
                "lang": pa.repeat(batch["lang"][0], len(term_starts)),
                "term": words.dictionary.take(key_terms[term_starts]),
                "documents": np.add.reduceat(weights, key_starts[term_starts]),
                "groups": pa.ListArray.from_arrays(offsets, groups[key_groups]),
                "counts": pa.ListArray.from_arrays(offsets, counts),
            }
        )
