"""Link 64-bit fingerprints within a small Hamming distance using multi-index hashing.

Follows Norouzi, Punjani and Fleet (2012). Each fingerprint is split into segments, and each segment
keys a hash table. Two close fingerprints must be within a smaller radius in at least one segment,
so probing a small Hamming ball in every table finds all such pairs. Candidates are then verified
using the full distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.llm.ragged import concat_ranges
from cardsift.llm.tasks import chunk_by_size
from cardsift.skew import join_lookup
from cardsift.sources.scratch import materialize
from cardsift.workers import RecordBatches, map_batches

# A bucket key is the segment value plus the segment index shifted left by this many bits.
_TABLE_SHIFT = 32
# Shuffling one probe costs about as much as verifying this many candidates.
_CANDIDATES_PER_PROBE = 50
_PAIR_BATCH_SIZE = 1 << 20


class Segment(NamedTuple):
    shift: int
    width: int
    radius: int

    @property
    def ball_size(self) -> int:
        return sum(
            math.comb(self.width, distance) for distance in range(self.radius + 1)
        )

    def flips(self) -> list[int]:
        """Return the XOR masks that enumerate a value's Hamming ball, including the zero mask."""
        return [
            sum(1 << bit for bit in bits)
            for distance in range(self.radius + 1)
            for bits in combinations(range(self.width), distance)
        ]


def split_into_segments(num_segments: int, max_distance: int) -> list[Segment]:
    """Split 64 bits into segments with ``sum(radius + 1) > max_distance``, so no pair is missed."""
    bounds = [64 * i // num_segments for i in range(num_segments + 1)]
    quotient, remainder = divmod(max_distance + 1, num_segments)
    segments = [
        Segment(bounds[i], bounds[i + 1] - bounds[i], quotient - (i >= remainder))
        for i in range(num_segments)
    ]
    return [segment for segment in segments if segment.radius >= 0]


def choose_optimal_segments(num_fingerprints: int, max_distance: int) -> list[Segment]:
    """Return the segmentation with the lowest estimated cost.

    Wider segments need more probes but yield fewer false positives. All find the same pairs.
    """

    def estimate_cost(segments: list[Segment]) -> float:
        return sum(
            segment.ball_size
            * (_CANDIDATES_PER_PROBE + num_fingerprints / 2**segment.width)
            for segment in segments
        )

    return min(
        (split_into_segments(count, max_distance) for count in (2, 3, 4)),
        key=estimate_cost,
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    segments: list[Segment] | None = None,
    rows_per_tile: int = 2000,
) -> DataFrame:
    """Return edges (``node``, ``other``) with the same connected components as all close pairs.

    ``fingerprints`` must be materialized, with distinct values in its ``fingerprint`` column. Each
    task reduces its verified pairs to one edge per fingerprint, so a dense cluster yields no more
    edges than members. Buckets larger than ``rows_per_tile`` are split into tiles, which are
    distributed across tasks and together cover all pairs.
    """
    segments = segments or choose_optimal_segments(fingerprints.count(), max_distance)
    buckets = [
        F.shiftrightunsigned("fingerprint", segment.shift).bitwiseAND(
            (1 << segment.width) - 1
        )
        + (table_id << _TABLE_SHIFT)
        for table_id, segment in enumerate(segments)
    ]
    entries = fingerprints.select(
        "fingerprint", F.explode(F.array(*buckets)).alias("home")
    )
    probes = _generate_probes(entries, segments).withColumn(
        "is_entry", F.col("bucket") == F.col("home")
    )
    tile_counts = materialize(_tile_counts(entries, segments, rows_per_tile))
    tiled = join_lookup(probes, tile_counts, "bucket", "left").select(
        "bucket", "fingerprint", F.inline_outer(_assign_tiles(F.col("tiles")))
    )
    partitioned = tiled.repartition("bucket", "tile").sortWithinPartitions(
        "bucket", "tile"
    )

    def build_edges(batches: RecordBatches) -> RecordBatches:
        for batch in _rebatch_by_tile(batches):
            yield _build_tile_edges(batch, max_distance)

    return map_batches(partitioned, build_edges, "node long, other long")


def _generate_probes(entries: DataFrame, segments: list[Segment]) -> DataFrame:
    """Generate one probe row per ``bucket`` in the Hamming ball around ``home``.

    For each pair of buckets, only the one with the higher key probes the other.
    """
    balls = (",".join(f"{mask}L" for mask in segment.flips()) for segment in segments)
    masks = F.array(*(F.expr(f"array({ball})") for ball in balls))
    exploded = entries.withColumn(
        "flip", F.explode(masks[F.shiftright("home", _TABLE_SHIFT)])
    )
    probes = exploded.withColumn("bucket", F.col("home").bitwiseXOR(F.col("flip")))
    return probes.where(F.col("bucket") <= F.col("home"))


def _tile_counts(
    entries: DataFrame, segments: list[Segment], rows_per_tile: int
) -> DataFrame:
    """Compute the side length, ``tiles``, of the tile grid for each skewed bucket.

    The sums exclude home buckets so sparse that a full Hamming ball of them would fit in one tile.
    """
    sparse_threshold = rows_per_tile // max(segment.ball_size for segment in segments)
    sizes = entries.groupBy("home").count().where(F.col("count") > sparse_threshold)
    grid_size = F.ceil(F.sum("count") / rows_per_tile).alias("tiles")
    return (
        _generate_probes(sizes, segments)
        .groupBy("bucket")
        .agg(grid_size)
        .where(F.col("tiles") > 1)
    )


def _assign_tiles(grid_size: Column) -> Column:
    """Assign each entry to one row of its bucket's tile grid, and each probe to one column."""

    def make_assignment(
        tile: Column, is_entry: Column | bool, is_probe: bool
    ) -> Column:
        flags = F.lit(is_entry).alias("is_entry"), F.lit(is_probe).alias("is_probe")
        return F.struct(tile.cast("long").alias("tile"), *flags)

    salt = F.pmod(F.xxhash64("fingerprint"), grid_size)
    indexes = F.sequence(F.lit(0), grid_size - 1)
    row_tiles = F.transform(
        indexes, lambda i: make_assignment(salt * grid_size + i, True, False)
    )
    col_tiles = F.transform(
        indexes, lambda i: make_assignment(i * grid_size + salt, False, True)
    )
    untiled = F.array(make_assignment(F.lit(0), F.col("is_entry"), True))
    return (
        F.when(grid_size.isNull(), untiled)
        .when(F.col("is_entry"), F.concat(row_tiles, col_tiles))
        .otherwise(col_tiles)
    )


def _tile_group_ids(batch: pa.RecordBatch) -> np.ndarray:
    """Assign a sequential group ID to each run of rows with the same bucket and tile."""
    changes = (np.diff(batch["bucket"].to_numpy()) != 0) | (
        np.diff(batch["tile"].to_numpy()) != 0
    )
    return np.concatenate([[0], np.cumsum(changes)])


def _rebatch_by_tile(batches: RecordBatches) -> RecordBatches:
    """Rebatch rows so that no tile is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        group_ids = _tile_group_ids(combined)
        last_tile_start = np.searchsorted(group_ids, group_ids[-1])
        pending = [combined[last_tile_start:]]
        if last_tile_start:
            yield combined[:last_tile_start]
    yield from pending


def _find_close_pairs(batch: pa.RecordBatch, max_distance: int) -> Iterator[np.ndarray]:
    """Yield fingerprint pairs within ``max_distance``, in chunks of shape ``(2, n)``."""
    fingerprints = batch["fingerprint"].to_numpy()
    groups = _tile_group_ids(batch)
    is_entry, is_probe = (
        batch[name].to_numpy(zero_copy_only=False) for name in ("is_entry", "is_probe")
    )
    entries = fingerprints[is_entry]
    probes = fingerprints[is_probe]
    sizes = np.bincount(groups[is_entry], minlength=groups[-1] + 1)
    starts = (np.cumsum(sizes) - sizes)[groups[is_probe]]
    candidate_counts = sizes[groups[is_probe]]
    for chunk in chunk_by_size(candidate_counts, _PAIR_BATCH_SIZE):
        left = np.repeat(probes[chunk], candidate_counts[chunk])
        right = entries[concat_ranges(starts[chunk], candidate_counts[chunk])]
        distance = np.bitwise_count((left ^ right).view(np.uint64))
        is_close = (distance > 0) & (distance <= max_distance)
        yield np.stack([left[is_close], right[is_close]])


def _build_tile_edges(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Link each fingerprint to the smallest one in its connected component within the batch."""
    nodes = np.unique(batch["fingerprint"].to_numpy())
    roots = np.arange(len(nodes))
    for pairs in _find_close_pairs(batch, max_distance):
        pair_roots = roots[np.searchsorted(nodes, pairs)]
        while (needs_merge := pair_roots[0] != pair_roots[1]).any():
            pair_roots = pair_roots[:, needs_merge]
            np.minimum.at(roots, pair_roots.max(axis=0), pair_roots.min(axis=0))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
            pair_roots = roots[pair_roots]
    is_non_root = nodes[roots] != nodes
    return pa.record_batch(
        {"node": nodes[is_non_root], "other": nodes[roots[is_non_root]]}
    )
