"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force reference."""

from __future__ import annotations

import random
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from cardsift.llm.hamming_index import (
    choose_optimal_segments,
    split_into_segments,
    find_spanning_edges,
)
from cardsift.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.building import values
from tests.llm.building import (
    ascii_lower,
    make_documents_df,
    sort_nulls_first,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_simhash(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    majority_bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return to_signed_int64(sum(1 << bit for bit in majority_bits))


def find_pairs_within_distance(nodes, max_distance=4):
    return [
        (a, b)
        for a, b in combinations(nodes, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def build_corpus():
    base_words = generate_text(9, 600).split()
    truncated_texts = [" ".join(base_words[: 600 - 3 * n]) for n in range(40)]
    return [
        *make_edge_case_rows(),
        *enumerate([*truncated_texts, generate_text(3).upper()], start=100),
    ]


def test_groups_match_brute_force_connected_components(spark):
    rows = [(doc_id, reference_simhash(text)) for doc_id, text in build_corpus()]
    nodes = {node for _, node in rows}
    components = find_connected_components(nodes, find_pairs_within_distance(nodes))
    assert max(map(len, components.values())) > 5

    def get_min_doc_id(node):
        return min(
            {n for n, other in rows if other in components[node]} - {None}, default=None
        )

    docs = make_documents_df(spark, build_corpus())
    actual = values(
        find_near_duplicate_groups(docs), "doc_id", "fingerprint", "component_id"
    )
    assert actual == sort_nulls_first(
        (doc_id, node, get_min_doc_id(node)) for doc_id, node in rows
    )

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    representatives = [
        (row.doc_id, reference_simhash(row.text)) for row in deduplicated_df.collect()
    ]
    assert (
        len(representatives)
        == len({components[node] for _, node in representatives})
        == len(set(components.values()))
    )
    assert all(doc_id == get_min_doc_id(node) for doc_id, node in representatives)


def test_deduplication_shuffles_documents_once(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, [(1, "a text"), (1, "a text"), (2, "A text")])
    )
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("Exchange") == 2
    ), "one for the documents and one for the keys to keep"
    assert values(deduplicated_df, "doc_id") == [1]


@pytest.mark.parametrize(
    ("distance", "segments", "tile_rows"),
    [(4, 2, 2_000), (4, 3, 2_000), (4, 3, 40), (2, 4, 40)],
)
def test_index_preserves_components_for_any_partitioning(
    spark, configure, distance, segments, tile_rows
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 500)
    rng, nodes = random.Random(distance), set()
    for _ in range(60):
        node = rng.getrandbits(64)
        for num_flips in (distance, distance, distance + 1, 1):
            nodes.add(
                node := node ^ sum(1 << bit for bit in rng.sample(range(64), num_flips))
            )
    nodes |= {node ^ rng.getrandbits(14) << 50 for _ in range(200)}
    nodes = sorted(map(to_signed_int64, nodes))

    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": nodes}))
    edges = find_spanning_edges(
        fingerprints_df, distance, split_into_segments(segments, distance), tile_rows
    ).collect()
    assert find_connected_components(nodes, edges) == find_connected_components(
        nodes, find_pairs_within_distance(nodes, distance)
    )


def test_dense_cluster_yields_far_fewer_edges_than_pairs(spark):
    nodes = list(range(1_024))
    edges = find_spanning_edges(
        spark.createDataFrame(pa.table({"fingerprint": nodes})), 4
    ).collect()
    assert len(set(find_connected_components(nodes, edges).values())) == 1
    assert len(edges) < len(find_pairs_within_distance(nodes)) / 40


def test_segment_count_decreases_with_corpus_size():
    assert [
        len(choose_optimal_segments(size, 4)) for size in (10**3, 10**8, 10**11)
    ] == [4, 3, 2]
