"""Tests for quality metrics and adaptive outlier bounds against reference implementations."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from cardsift.llm.quality_rules import (
    COUNT_COLUMNS,
    drop_low_quality,
    evaluate_quality,
    compute_quality_bounds,
)
from tests.building import values
from tests.llm.building import (
    make_documents_df,
    sort_nulls_first,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def reference_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def with_symbols(text):
    return text.replace(" ", "* ")


def test_quality_counts_match_reference(spark):
    half_repeated = " ".join(f"w{n}" for n in [*range(15), *range(15), *range(15, 45)])
    texts = [
        "a a a a",
        "a b c\na b c\n \n \na b c \n#$|",
        half_repeated,
        half_repeated + " w0 w1 w2",
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate([*texts, generate_text(7, 49), generate_text(7, 50)], start=100),
    ]
    result_df = evaluate_quality(make_documents_df(spark, rows))
    expected = [(doc_id, *reference_quality_counts(text)) for doc_id, text in rows]
    assert values(
        result_df, "doc_id", *COUNT_COLUMNS, "base_failed"
    ) == sort_nulls_first(expected)
    assert result_df.where("kept IS NULL OR kept AND base_failed").isEmpty()


def test_applies_bounds_per_group(spark, stored_plans):
    rows = [(n, generate_text(n), "en", "news") for n in range(130)]
    rows += [
        (200 + n, with_symbols(generate_text(n)), "en", "maths") for n in range(35)
    ]
    rows += [
        (300 + n, generate_text(n, syllables=(4, 7)), None, None) for n in range(35)
    ]
    rows += [
        (1_000, with_symbols(generate_text(1)), "en", "news"),
        (1_001, generate_text(1, syllables=(4, 7)), "en", "news"),
        (1_002, generate_text(1), None, None),
        (1_003, generate_text(1) + "\nmenu" * 30, "en", "news"),
        # Groups this small fall back to language-level bounds, then to corpus-level bounds.
        (1_004, generate_text(1), None, "tiny"),
        (1_005, with_symbols(generate_text(1)), "xx", "tiny"),
        (1_006, generate_text(1), "xx", "tiny"),
        # The same document passes in "maths" but fails in "news".
        (1_000, with_symbols(generate_text(1)), "en", "maths"),
    ]
    docs = make_documents_df(spark, rows)
    assert values(
        evaluate_quality(docs).where("NOT kept"), "doc_id", "failed_rules"
    ) == [
        # An asterisk on every word also makes this a word-length outlier in its group.
        (1_000, "word_length,symbols"),
        (1_001, "word_length"),
        (1_002, "word_length"),
        (1_003, "duplicate_lines,repeated_words"),
        (1_004, "word_length"),
        (1_005, "symbols"),
    ]
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert values(filtered_df, "doc_id", "text", "lang", "source") == sort_nulls_first(
        rows[:200] + rows[-2:]
    )
    assert not re.search("Python|MapInArrow|Pandas", "".join(stored_plans))


def test_duplicates_of_low_quality_page_do_not_skew_bounds(spark):
    rows = [(n, generate_text(n)) for n in range(40)] + [
        (n, with_symbols(generate_text(0))) for n in range(40, 99)
    ]
    assert values(drop_low_quality(make_documents_df(spark, rows)), "doc_id") == list(
        range(40)
    )


def generate_text_with_asterisks(seed, rate, length=400):
    rng = random.Random(seed)
    return " ".join(
        word + "*" * (rng.random() < rate)
        for word in generate_text(seed, length).split()
    )


def test_symbol_rate_threshold_adapts_to_group(spark):
    rates_by_source = {"plain": 0.005, "marked": 0.05}
    rows = [
        (n, generate_text_with_asterisks(n, rate), "en", source)
        for source, rate in rates_by_source.items()
        for n in range(40)
    ]
    rows += [
        (99, generate_text(99, 400).replace(" ", "* ", 24), "en", source)
        for source in rates_by_source
    ]
    assert values(
        drop_low_quality(make_documents_df(spark, rows)).where("doc_id = 99"), "source"
    ) == ["marked"]


def test_bounds_and_filter_results_match_exact_quantile_reference(spark):
    rng = random.Random(0)
    group_sizes = {
        ("en", "a"): 61,
        ("en", "b"): 35,
        ("en", "small"): 9,
        ("fr", "a"): 13,
    }
    rows = []
    for n, group in enumerate(Counter(group_sizes).elements()):
        menu_lines = "\nmenu" * rng.choice([0] * 9 + [2, 5, 20])
        rows.append(
            (
                n,
                generate_text_with_asterisks(n, rng.random() ** 6, rng.randint(40, 300))
                + menu_lines,
                *group,
            )
        )
    counts = np.array([reference_quality_counts(row[1]) for row in rows])
    rates = counts[:, 1:5] / counts[:, :1]
    passes_base_rules = counts[:, 5] == 0

    def reference_bounds(group):
        for depth in (2, 1, 0):
            sample_mask = passes_base_rules & [
                row[2 : 2 + depth] == group[:depth] for row in rows
            ]
            if sample_mask.sum() >= 30:
                break
        p5_word_count = np.quantile(counts[sample_mask, 0], 0.05, method="inverted_cdf")
        quartiles = np.quantile(
            rates[sample_mask], [0.25, 0.75], axis=0, method="inverted_cdf"
        )
        for rule_index, (q1, q3, unit) in enumerate(zip(*quartiles, (1, 1, 1, 6))):
            margin = 3 * max(
                q3 - q1, math.sqrt(unit * (unit + q3 * p5_word_count)) / p5_word_count
            )
            yield 0 if rule_index else q1 - margin, q3 + margin

    docs = make_documents_df(spark, rows)
    expected = {g: np.array([*reference_bounds(g)]) for g in group_sizes}
    actual = {
        tuple(row[:2]): np.array(row[2:])
        for row in compute_quality_bounds(docs).collect()
    }
    assert actual.keys() == expected.keys()
    assert all(actual[group] == pytest.approx(expected[group]) for group in group_sizes)
    bounds = np.array([expected[row[2:]] for row in rows])
    passes_all_rules = passes_base_rules & (
        (bounds[..., 0] <= rates) & (rates <= bounds[..., 1])
    ).all(axis=1)
    assert 60 < passes_all_rules.sum() < passes_base_rules.sum()
    assert values(evaluate_quality(docs), "doc_id", "kept") == list(
        enumerate(passes_all_rules)
    )
