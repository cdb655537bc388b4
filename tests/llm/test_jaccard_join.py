"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from cardsift.llm import definitions, jaccard_join, queries
from cardsift.llm.jaccard_join import (
    SimilarityConfig,
    count_similar_documents,
    find_similar_pairs,
    find_similarity_groups,
)
from cardsift.llm.shingles import build_shingle_sets
from tests.building import values
from tests.comparing import assert_same_rows
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    run_corpus_sql,
    make_documents_df,
    sort_nulls_first,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def reference_shingles(text, size):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size, 0) + 1)
        if words
    }


def reference_similar_pairs(texts, similarity):
    """Yield ``(i, j, intersection_size, union_size)`` for each pair of similar texts, by index."""
    shingle_sets = [
        reference_shingles(text, similarity.shingle_words) for text in texts
    ]
    for i, j in combinations(range(len(shingle_sets)), 2):
        intersection_size = len(shingle_sets[i] & shingle_sets[j])
        union_size = len(shingle_sets[i]) + len(shingle_sets[j]) - intersection_size
        if (
            intersection_size
            and 100 * intersection_size >= similarity.percent * union_size
        ):
            yield i, j, intersection_size, union_size


def reference_groups(rows, similarity):
    groups = [{i} for i in range(len(rows))]
    for left, right, *_ in reference_similar_pairs(
        [text for _, text in rows], similarity
    ):
        merged = groups[left] | groups[right]
        for i in merged:
            groups[i] = merged
    for (doc_id, text), group in zip(rows, groups):
        ids = [rows[i][0] for i in group if rows[i][0] is not None]
        yield doc_id, len(reference_shingles(text, similarity.shingle_words)), min(
            ids, default=None
        )


def apply_random_edits(words, rng, num_edits, vocab_size):
    words = list(words)
    for _ in range(num_edits):
        i = rng.randrange(len(words) + 1)
        word = f"w{rng.randrange(vocab_size)}"
        words[i : i + rng.randint(0, 1)] = [word] * rng.randint(0, 1)
    return words


def generate_near_duplicates(seed, count=150):
    """Generate texts by lightly editing earlier ones, so many pairs are near the threshold."""
    rng = random.Random(seed)
    texts = [
        apply_random_edits([], rng, num_edits, 40) for num_edits in (8, 40, 70, 120)
    ]
    while len(texts) < count:
        texts.append(apply_random_edits(rng.choice(texts), rng, rng.randint(0, 7), 40))
    return [" ".join(words) for words in texts]


@pytest.fixture
def compared(monkeypatch):
    """Count candidate pairs reaching the additional prefix filters and verification, by column."""
    counts = {"prefixes": 0, "shingles": 0}
    original_with_both = jaccard_join._with_both

    def count_and_join(pairs_df, lookup_df):
        counts[lookup_df.columns[1]] += pairs_df.count()
        return original_with_both(pairs_df, lookup_df)

    monkeypatch.setattr(jaccard_join, "_with_both", count_and_join)
    return counts


def test_shingle_hashing_preserves_intersection_sizes():
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "a b",
        "A\tb",
        "b a",
        "a b a",
        "a a a a a a a",
        *generate_near_duplicates(0, 30),
        "",
    ]
    hashed = build_shingle_sets(pa.array(texts), 3)
    hashed = [set(hashed.rows(slice(i, i + 1)).values) for i in range(len(texts))]
    reference = [reference_shingles(text, 3) for text in texts]
    assert [[len(a & b) for a in hashed] for b in hashed] == [
        [len(a & b) for a in reference] for b in reference
    ]


def test_groups_handle_edge_cases_transitive_matches_and_exact_threshold(spark):
    words = generate_text(9, 200).split()
    # Sharing 40 of 50 shingles meets the threshold; 39 of 49 does not.
    # In the sliding-window chain, only adjacent texts match.
    texts = [words[:44], words[:54], words[100:143], words[100:153]]
    texts += [generate_text(8, 200).split()[i : i + 100] for i in range(0, 100, 10)]
    long_text = generate_text(1, 30_000).upper() + " more"
    extra_texts = ["", None, "ONE", "two words", "Été", "été", long_text]
    rows = [
        *make_edge_case_rows(),
        *enumerate([*map(" ".join, texts), *extra_texts], start=100),
    ]
    groups_df = find_similarity_groups(make_documents_df(spark, rows))
    expected = sort_nulls_first(reference_groups(rows, SimilarityConfig()))
    assert values(groups_df, "doc_id", "n_shingles", "component_id") == expected
    assert {(101, 50, 100), (103, 49, 103), (113, 96, 104), (114, 0, 114)} <= set(
        expected
    )


@pytest.mark.parametrize(
    ("similarity", "few_pairs"),
    [(SimilarityConfig(2, 80), 0), (SimilarityConfig(1, 90, orders=1), 10**9)],
)
def test_near_duplicate_groups_match_brute_force(
    spark, monkeypatch, configure, similarity, few_pairs
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    monkeypatch.setattr(jaccard_join, "_TILE_ENTRIES", 7)
    monkeypatch.setattr(jaccard_join, "_FEW_PAIRS_PER_ENTRY", few_pairs)
    rows = list(enumerate(generate_near_duplicates(similarity.percent)))
    groups_df = find_similarity_groups(make_documents_df(spark, rows), similarity)
    assert values(groups_df, *groups_df.columns) == list(
        reference_groups(rows, similarity)
    )


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(1, 60, orders=4), SimilarityConfig(3, 100)]
)
def test_finds_all_similar_pairs_of_distinct_texts(
    spark, monkeypatch, compared, similarity
):
    monkeypatch.setattr(jaccard_join, "_TILE_ENTRIES", 20)
    texts = list(
        dict.fromkeys(
            [
                *generate_near_duplicates(1),
                *map(str.upper, generate_near_duplicates(1, 20)),
            ]
        )
    )
    pairs_df, members_df = find_similar_pairs(
        make_documents_df(spark, enumerate(texts * 2)), similarity
    )
    ids = values(members_df, "doc_id", "text_id")
    assert [text_id for _, text_id in ids] == [
        text_id for _, text_id in ids[: len(texts)]
    ] * 2
    first_doc_ids = {text_id: doc_id for doc_id, text_id in ids[: len(texts)]}
    actual = [
        (*sorted(map(first_doc_ids.get, pair[:2])), *pair[2:])
        for pair in pairs_df.collect()
    ]
    assert actual and sorted(actual) == list(reference_similar_pairs(texts, similarity))
    assert len(actual) <= compared["shingles"] <= compared["prefixes"]
    assert similarity.percent == 100 or compared["shingles"] < compared["prefixes"]


def test_similar_document_counts_match_brute_force_without_pairing_duplicates(
    spark, compared
):
    texts = generate_near_duplicates(3, 60)
    similarity = SimilarityConfig(2, 80)
    texts.append(f"{texts[3]} more")
    rows = [*make_edge_case_rows(), *enumerate(texts + 300 * texts[3:4], start=100)]
    pairs = reference_similar_pairs([text for _, text in rows], similarity)
    degrees = Counter(node for pair in pairs for node in pair[:2])
    expected = [
        (*group, degrees[i])
        for i, group in enumerate(reference_groups(rows, similarity))
    ]
    counts_df = count_similar_documents(make_documents_df(spark, rows), similarity)
    assert values(
        counts_df, "doc_id", "n_shingles", "component_id", "n_links"
    ) == sort_nulls_first(expected)
    assert max(degrees.values()) > 300 and compared["prefixes"] < len(texts) ** 2 / 2


def test_candidate_count_is_linear_for_large_cluster_and_shared_passage(
    spark, compared
):
    page = generate_text(1, 120)
    passage = generate_text(2, 100)
    cluster_rows = [(n, f"{page} visitor {n}") for n in range(1_500)]
    shared_passage_rows = [
        (2_000 + n, f"{passage} {generate_text(10 + n, 16, (3, 4))}")
        for n in range(1_500)
    ]
    groups_df = find_similarity_groups(
        make_documents_df(spark, cluster_rows + shared_passage_rows)
    )
    assert values(groups_df, "component_id") == [0] * 1_500 + [
        doc_id for doc_id, _ in shared_passage_rows
    ]
    assert compared["prefixes"] <= 2 * len(cluster_rows)


@pytest.mark.parametrize("operator", [find_similarity_groups, count_similar_documents])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents_df(spark, [])).isEmpty()


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError, match="1 to 100"):
        SimilarityConfig(percent=0)


def test_sample_groups_match_reference_sql(spark, sample_folder):
    expected = run_corpus_sql(sample_folder, definitions.SHINGLE_GROUPS_SQL)
    assert_same_rows(queries.shingle_groups(spark, sample_folder), expected)
