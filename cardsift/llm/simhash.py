"""Near-duplicate detection using SimHash fingerprints of word shingles."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsift.llm.documents import row_key, unique_column_name, text_or_empty
from cardsift.llm.hamming_index import find_spanning_edges
from cardsift.llm.tasks import map_column
from cardsift.operators.graphs import connected_components
from cardsift.skew import repartition_small_input, join_lookup
from cardsift.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bitwise strict majority of the shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words forms a single
    shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(shingle_size)), strict=False),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the component's minimum ID).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null texts and
    texts with no words have fingerprint 0 and are matched like any other. ``component_id`` is null
    only if every ID in the component is null.
    """
    members, representatives = _cluster_fingerprints(docs, shingle_words, max_distance)
    return join_lookup(members, representatives, "root").select(
        "row_key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the minimum ID in each group, dropping exact duplicates of it too."""
    _, representatives = _cluster_fingerprints(docs, shingle_words, max_distance)
    key_col = unique_column_name(docs, "leader")
    row_num_col = unique_column_name(docs, "copy")
    # Cast to the materialized key's exact type so the window and join share one shuffle of the texts.
    keyed = docs.withColumn(
        key_col, row_key().cast(representatives.schema["leader"].dataType)
    )
    numbered = keyed.withColumn(
        row_num_col, F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    deduped = numbered.where(F.col(row_num_col) == 1).join(
        representatives.select("leader").toDF(key_col), key_col
    )
    return deduped.drop(key_col, row_num_col)


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``row_key``, ``fingerprint`` and ``root``, and each root's ``leader``.

    ``root`` identifies the connected component, and ``leader`` is its representative row's key.
    Texts are read once and never shuffled. Fingerprints are deduplicated before the edge search.
    """

    def compute_fingerprints(text_array: pa.Array) -> list[pa.Array]:
        encoded = text_array.cast(pa.large_binary()).to_pylist()
        return [
            pa.array([fingerprint(text, shingle_words) for text in encoded], pa.int64())
        ]

    texts = repartition_small_input(
        docs.select(row_key().alias("row_key"), text_or_empty().alias("text")), docs
    )
    fingerprints = materialize(
        map_column(texts, "text", compute_fingerprints, "fingerprint long")
    )
    nodes = materialize(fingerprints.select("fingerprint").distinct())
    components = connected_components(find_spanning_edges(nodes, max_distance)).toDF(
        "fingerprint", "root"
    )
    with_roots = join_lookup(fingerprints, components, "fingerprint", "left")
    members = materialize(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    min_row_key = F.min(F.struct(F.isnull("row_key.doc_id"), "row_key"))["row_key"]
    return members, materialize(
        members.groupBy("root").agg(min_row_key.alias("leader"))
    )
