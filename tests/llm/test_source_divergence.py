"""Tests for source divergence against dense reference implementations in Python and SQL."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa

from cardsift.llm import definitions, queries
from cardsift.llm import source_divergence as audit
from tests.building import values
from tests.comparing import assert_same_rows
from tests.llm.building import (
    ascii_lower,
    run_corpus_sql,
    make_documents_df,
    sort_nulls_first,
    make_edge_case_rows,
    generate_text,
)

TERM_PATTERN = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def reference_source_divergence(rows, min_documents):
    docs = [
        (row[2] or "", row[3] or "", TERM_PATTERN.findall(ascii_lower(row[1])))
        for row in rows
    ]
    for lang in {doc[0] for doc in docs}:
        lang_docs = [doc[1:] for doc in docs if doc[0] == lang]
        doc_frequencies = Counter(term for _, terms in lang_docs for term in set(terms))
        vocab = {
            term for term, count in doc_frequencies.items() if count >= min_documents
        }
        counts = {source: Counter() for source, _ in lang_docs}
        for source, terms in lang_docs:
            counts[source].update(term for term in terms if term in vocab)
        probs = {
            source: reference_term_probabilities(count, vocab)
            for source, count in counts.items()
        }
        q = reference_term_probabilities(sum(counts.values(), Counter()), vocab)
        for source, p in probs.items():
            other_sources = [other for other in probs if other != source]
            pairs = {
                other: sum(chi_square_term(p[t], probs[other][t]) for t in vocab)
                for other in other_sources
            }
            terms = {
                t: chi_square_term(p[t], q[t]) for t in counts[source] if p[t] > q[t]
            }
            for part, items, limit in (("pair", pairs, None), ("term", terms, 10)):
                ranked = sorted(
                    items.items(), key=lambda item: (-item[1], item[0].encode())
                )
                for rank, (item, value) in enumerate(ranked[:limit], start=1):
                    yield lang, source, part, item, value, rank


def reference_term_probabilities(counts, vocab):
    total = counts.total() + 2 * len(vocab)
    return {term: 1 + 10**9 * (counts[term] + 2) // total for term in vocab}


def chi_square_term(p, q):
    return (p - q) ** 2 // (p + q)


def test_matches_reference_with_edge_cases_and_cross_source_duplicates(spark):
    sources = ["a", "B", "é", "😀", "～", None, ""]
    rows = [
        (*row, "en", sources[n % 7]) for n, row in enumerate(make_edge_case_rows() * 3)
    ]
    rows += [
        (n, generate_text(n % 25, 30, (1, 2)), ["en", None][n % 2], sources[n % 5])
        for n in range(99)
    ]
    rows += [
        (1, "12 34", "en", "no terms"),
        (2, "rare", "fr", "a"),
        (3, "mot", "fr", "b"),
    ]
    rows += [(4, "Solo solo", "de", "only")] * 3
    rows += [(5, "x y z", "es", "a"), (6, "w", "es", "b")] * 3
    result_df = audit.compute_source_divergence(
        make_documents_df(spark, rows), min_documents=3
    )
    assert values(result_df, *result_df.columns) == sort_nulls_first(
        reference_source_divergence(rows, 3)
    )


def test_duplicates_are_tokenized_once_and_all_counted(spark, monkeypatch):
    tokenized_count = spark.sparkContext.accumulator(0)
    original_tally = audit._tally

    def tally_spy(batches):
        for batch in batches:
            tokenized_count.add(len(batch))
            yield from original_tally(iter([batch]))

    monkeypatch.setattr(audit, "_tally", tally_spy)
    rows = [(n, "go go stop", "en", "ab"[n % 4 == 0]) for n in range(400)] + [
        (0, "go", "en", "a")
    ]
    groups_df, counts_df = audit.count_terms(make_documents_df(spark, rows))
    assert tokenized_count.value == 2
    assert values(
        counts_df.join(groups_df, "group"), "term", "source", "count", "documents"
    ) == [
        ("go", "a", 601, 401),
        ("go", "b", 200, 401),
        ("stop", "a", 300, 400),
        ("stop", "b", 100, 400),
    ]


def test_term_counts_are_independent_of_chunk_size(monkeypatch):
    group_counts = [
        [{"group": group, "count": group + 1} for group in range(n + 1)]
        for n in range(6)
    ]
    texts = [generate_text(n, 40, (1, 1)) for n in range(6)]
    batch = pa.record_batch(
        {"lang": ["en"] * 6, "text": texts, "holders": group_counts}
    )

    def aggregate_counts():
        totals = Counter()
        for row in pa.Table.from_batches(audit._tally(iter([batch]))).to_pylist():
            totals[row["term"]] += row["documents"]
            totals.update(
                {(row["term"], g): n for g, n in zip(row["groups"], row["counts"])}
            )
        return totals

    expected = aggregate_counts()
    monkeypatch.setattr(audit, "_MAX_USES", 7)
    assert aggregate_counts() == expected


def test_scaled_share_is_exact_when_intermediates_exceed_64_bits(spark):
    counts_df = spark.sql(
        "SELECT 3000000000000L AS count, 7000000000001L AS total, 5L AS vocabulary"
    )
    share = counts_df.select(audit._scaled_share("count", "total")).first()[0]
    assert share == 1 + 10**9 * 3_000_000_000_002 // 7_000_000_000_011


def test_empty_input_returns_no_rows(spark):
    assert audit.compute_source_divergence(make_documents_df(spark, [])).isEmpty()


def test_matches_sql_definition_on_sample_data(spark, sample_folder):
    expected = run_corpus_sql(sample_folder, definitions.SOURCE_DIFFERENCES_SQL)
    assert_same_rows(queries.source_differences(spark, sample_folder), expected)
