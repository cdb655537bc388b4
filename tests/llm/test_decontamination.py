"""Tests for benchmark decontamination against a brute-force check of every alignment."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cardsift.llm import decontamination
from cardsift.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_contamination,
)
from tests.building import values
from tests.llm.building import (
    make_documents_df,
    sort_nulls_first,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_WORDS = [f"w{n}" for n in range(13)]


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def overlaps(text, item):
    words, item_words = (
        re.findall(r"[^\W_]+", (s or "").lower()) for s in (text, item)
    )
    for offset in range(-len(item_words), len(words)) if len(item_words) >= 8 else ():
        matches = [
            0 <= i < len(words) and words[i] == word
            for i, word in enumerate(item_words, offset)
        ]
        if any(
            sum(matches[i : i + 13]) >= min(11, len(item_words))
            for i in range(len(item_words))
        ):
            return True
    return False


def test_matches_with_at_most_two_substitutions(spark, stored_plans):
    patterns = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    rows = [
        (
            doc_id,
            " ".join(
                "x" if i in positions else word
                for i, word in enumerate(BENCHMARK_WORDS)
            ),
        )
        for doc_id, positions in enumerate(patterns)
    ]
    result_df = find_contamination(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, [(1, " ".join(BENCHMARK_WORDS))]),
    )
    expected = [
        (doc_id, len(positions) <= 2) for doc_id, positions in enumerate(patterns)
    ]
    assert values(result_df, "doc_id", "contaminated") == expected
    assert not re.search("EvalPython|MapInArrow|Pandas", "".join(stored_plans))


def test_overlap_counts_match_brute_force_on_small_vocabulary(spark):
    rng = random.Random(3)
    items = [(n, " ".join(rng.choices("abc", k=rng.randint(6, 18)))) for n in range(25)]
    rows = [
        (n, " ".join(rng.choices("abc", k=rng.randint(0, 200)))) for n in range(150)
    ]
    expected = [(n, sum(overlaps(text, item) for _, item in items)) for n, text in rows]
    assert 20 < sum(count > 0 for _, count in expected) < 130
    result_df = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    assert values(result_df, "doc_id", "n_items") == expected


def test_matching_ignores_case_and_position_in_edge_case_rows(spark):
    passage = generate_text(50, 30)
    short_passage = generate_text(51, 8)
    items = [
        (1, passage),
        (1, passage),
        (None, short_passage),
        (3, None),
        (4, ""),
        (5, "one"),
    ]
    contaminated_rows = [
        (100, generate_text(1, 30_000) + " " + passage.upper().replace(" ", ",  ")),
        (None, short_passage),
        *[(11, f"{short_passage}. {passage}")] * 2,
    ]
    clean_rows = [*make_edge_case_rows(), (102, " ".join(passage.split()[:10]))]
    docs = make_documents_df(spark, contaminated_rows + clean_rows)
    items = make_benchmark_df(spark, items)
    result_df = find_contamination(docs, items)
    assert result_df.count() == len(contaminated_rows + clean_rows)
    flagged = values(result_df.where("contaminated"), "doc_id", "n_items")
    assert flagged == [(None, 1), (11, 2), (11, 2), (100, 1)]
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns and values(
        clean_df, "doc_id", "text"
    ) == sort_nulls_first(clean_rows)
    assert drop_contaminated(docs, items.limit(0)).count() == len(
        contaminated_rows + clean_rows
    )


def test_short_items_require_full_match_and_are_counted_separately(spark):
    short_item = " ".join(BENCHMARK_WORDS[:7])
    items = make_benchmark_df(
        spark,
        [
            (1, short_item),
            (2, "Yes, please"),
            (3, "yes please"),
            (4, generate_text(1, 20)),
        ],
    )
    texts = [
        f"so {short_item.upper()}",
        short_item.replace("w3", "x"),
        f"yes\nplease {generate_text(1, 20)}",
        "yes",
    ]
    docs = make_documents_df(spark, enumerate(texts))
    result_df = find_contamination(docs, items)
    assert values(result_df, *result_df.columns) == [
        (0, False, 0, 1),
        (1, False, 0, 0),
        (2, True, 1, 2),
        (3, False, 0, 0),
    ]
    clean_df = drop_contaminated(docs, items, OverlapRule(short_items_count=True))
    assert values(clean_df, "doc_id") == [1, 3]


def test_shared_passage_avoids_all_pairs_verification(spark, monkeypatch):
    comparisons = spark.sparkContext.accumulator(0)
    original_most_matches = decontamination._most_matches

    @F.udf("int")
    def count_comparison(matches):
        comparisons.add(1)
        return matches

    monkeypatch.setattr(
        decontamination,
        "_most_matches",
        lambda rule: count_comparison(original_most_matches(rule)),
    )
    preamble = generate_text(1, 20).split()
    questions = [generate_text(100 + n, 15, (3, 4)).split() for n in range(800)]
    items = [(n, " ".join(preamble + question)) for n, question in enumerate(questions)]
    items.append((800, generate_text(2, 15)))
    # The full preamble matches every item that contains it. Its last ten words match an item only
    # when followed by words from that item's question.
    texts = [preamble + generate_text(1_000 + n, 15).split() for n in range(500)]
    texts += [
        preamble[10:] + generate_text(2_000 + n, 15, (5, 6)).split() for n in range(100)
    ]
    texts += [
        preamble[10:] + ["x", questions[7][1]],
        [*preamble, *questions[3], items[-1][1]],
    ]
    rows = list(enumerate(map(" ".join, texts)))
    actual = values(
        find_contamination(
            make_documents_df(spark, rows), make_benchmark_df(spark, items)
        ),
        "n_items",
    )
    reference_counts = [
        sum(overlaps(text, item) for _, item in items) for _, text in rows[-3:]
    ]
    assert reference_counts == [0, 1, 801] and actual == [0] * 100 + [1] + [
        800
    ] * 500 + [801]
    assert len(rows) < comparisons.value < 100 * len(rows)


@pytest.mark.parametrize("masks", [("1111111",), ("0110",), ("1x1",)])
def test_rejects_masks_that_could_miss_overlaps(masks):
    with pytest.raises(ValueError, match="mask"):
        OverlapRule(masks=masks)
