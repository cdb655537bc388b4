"""Compute each text's shingle prefixes under several global orderings, for prefix filtering.

Two sets can only be similar if their prefixes (their first few elements under a global ordering)
overlap. Every ordering here puts rare shingles first, so passages shared by many texts stay out of
the prefixes. Shingles that occur only once sort first in every ordering and match nothing, so they
are omitted, which leaves most texts with an empty prefix.

Document frequencies are counted over all texts, using packed arrays rather than one row each:

1. A *chunk* of texts sends each distinct shingle to that shingle's hash *bucket* once, so a
   shingle that appears in every text does not become a hot key.
2. The bucket aggregates the counts and returns those greater than one to each chunk.
3. The chunk sorts the shingles of each of its texts and selects the prefixes.

Shingles are shuffled as *tokens*: their bucket ID plus 32 hash bits. Shingles whose tokens collide
also share a position in the orderings, which may add a candidate pair but never drops one.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike, DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.llm.ragged import Ragged, lengths_to_offsets, concat_ranges, run_starts
from cardsift.llm.shingles import mix64, build_shingle_sets
from cardsift.llm.tasks import slice_batches
from cardsift.skew import get_shuffle_partitions
from cardsift.workers import RecordBatches, map_batches, map_groups

_CHUNK_BYTES = 8 << 20
# Each bucket receives the shingles of about this much text, roughly four million shingles.
_TEXT_BYTES_PER_BUCKET = 24 << 20
_DIGEST_BYTES = 32
_MESSAGE_SCHEMA = "bucket long, chunk long, tokens binary, marks binary, counts binary, digests binary"
_PREFIX_SCHEMA = (
    "node long, digest binary, size long, unique long, prefixes array<array<long>>"
)


def compute_shared_prefixes(
    texts: DataFrame, text_bytes: int, shingle_size: int, percent: int, orders: int
) -> DataFrame:
    """Return one row per distinct ``digest``. ``text_bytes`` is the total size of ``text``.

    ``node`` is the text's ID, ``size`` its shingle count and ``unique`` the number of its shingles
    found in no other text. For each ordering, ``prefixes`` lists the shared tokens in the text's
    prefix for a Jaccard similarity threshold of ``percent``. The lists are empty if the text cannot
    reach that threshold with any other text.
    """
    num_buckets = max(
        math.ceil(text_bytes / _TEXT_BYTES_PER_BUCKET),
        2 * get_shuffle_partitions(texts),
    )
    # Sort within partitions so that a retried task produces the same chunks.
    indexed_texts = texts.sortWithinPartitions("digest").select(
        F.monotonically_increasing_id().alias("node"), "digest", "text"
    )
    requests = map_batches(
        indexed_texts,
        partial(_build_count_requests, shingle_size, num_buckets),
        _MESSAGE_SCHEMA,
    )
    responses = map_groups(
        requests.groupBy("bucket"), _build_count_responses, _MESSAGE_SCHEMA
    )
    prefixes = map_groups(
        responses.groupBy("chunk"),
        partial(_select_prefixes, percent, orders),
        _PREFIX_SCHEMA,
    )
    return prefixes.dropDuplicates(["digest"])


def _build_count_requests(
    shingle_size: int, num_buckets: int, batches: RecordBatches
) -> RecordBatches:
    """Yield each chunk's per-bucket count requests, plus its manifest under a negative bucket ID.

    ``marks`` holds the text's index if a token occurs in only one text of the chunk, and otherwise
    the negated number of texts containing it. The manifest records which texts those are, along
    with each text's digest and, in ``counts``, its shingle count.
    """
    for chunk in slice_batches(batches, "text", _CHUNK_BYTES):
        chunk_id = chunk["node"][0].as_py()
        chunk = chunk.take(pc.subtract(pc.run_end_encode(chunk["digest"]).run_ends, 1))
        shingle_sets = build_shingle_sets(chunk["text"], shingle_size)
        tokens = ((shingle_sets.values >> 32) % num_buckets << 32) | (
            shingle_sets.values & 0xFFFFFFFF
        )
        text_indices = np.repeat(
            np.arange(len(chunk), dtype=np.int32), shingle_sets.lengths
        )
        distinct_tokens, inverse, counts = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        is_singleton = counts[inverse] == 1

        request_tokens = np.concatenate(
            [tokens[is_singleton], distinct_tokens[counts > 1]]
        )
        marks = np.concatenate([text_indices[is_singleton], -counts[counts > 1]])
        bucket_ids = (request_tokens >> 32).astype(np.min_scalar_type(num_buckets))
        sort_indices = np.argsort(bucket_ids, kind="stable")
        starts = run_starts(bucket_ids[sort_indices])
        offsets = np.append(starts, len(sort_indices))
        yield _build_message_batch(
            bucket_ids[sort_indices[starts]],
            np.full(len(starts), chunk_id),
            tokens=Ragged(request_tokens[sort_indices], offsets).to_binary(np.uint32),
            marks=Ragged(marks[sort_indices], offsets).to_binary(np.int32),
        )
        yield _build_message_batch(
            [-1 - chunk_id],
            [chunk_id],
            tokens=[tokens[~is_singleton].tobytes()],
            marks=[text_indices[~is_singleton].tobytes()],
            counts=[shingle_sets.lengths.tobytes()],
            digests=[Ragged.from_binary(chunk["digest"]).values.tobytes()],
        )


def _build_count_responses(messages: pa.Table) -> pa.Table:
    """Filter a bucket's requests to shared tokens and attach their corpus-wide ``counts``."""
    if messages["bucket"][0].as_py() < 0:
        return messages
    tokens = _unpack_column(messages, "tokens", np.uint32)
    marks = _unpack_column(messages, "marks", np.int32)
    inverse = np.unique(tokens.values, return_inverse=True)[1]
    counts = np.bincount(inverse, np.maximum(-marks.values, 1))[inverse].clip(
        max=2**32 - 1
    )
    shared_indices = np.flatnonzero(counts > 1)
    offsets = np.searchsorted(shared_indices, tokens.offsets)
    responses = _build_message_batch(
        messages["bucket"].to_numpy(),
        messages["chunk"].to_numpy(),
        tokens=Ragged(tokens.values[shared_indices], offsets).to_binary(),
        marks=Ragged(marks.values[shared_indices], offsets).to_binary(),
        counts=Ragged(counts[shared_indices], offsets).to_binary(np.uint32),
    )
    return pa.table(responses.filter(np.diff(offsets) > 0))


def _select_prefixes(percent: int, orders: int, messages: pa.Table) -> pa.Table:
    """Select each text's prefixes. The first ordering sorts by frequency. Later ones use
    progressively wider frequency bands, each with its own random order within a band.
    """
    is_manifest = pc.field("bucket") < 0
    manifest = messages.filter(is_manifest)
    tokens, text_indices, counts = _expand_shared_tokens(
        manifest, messages.filter(~is_manifest)
    )
    sizes = _unpack_column(manifest, "counts", np.int64).values
    shared_counts = np.bincount(text_indices, minlength=len(sizes))
    min_overlap = np.maximum(-(-sizes * percent // 100), 1)
    lengths = np.maximum(shared_counts - min_overlap + 1, 0)
    tokens, text_indices, counts = (
        array[lengths[text_indices] > 0] for array in (tokens, text_indices, counts)
    )

    prefix_indices = concat_ranges(
        lengths_to_offsets(shared_counts * (lengths > 0))[:-1], lengths
    )
    offsets = lengths_to_offsets(np.repeat(lengths, orders))
    prefixes = np.empty(offsets[-1], np.int64)
    for order in range(orders):
        bands = np.frexp(counts)[1] // (2 * order) if order else counts
        sort_indices = np.lexsort(
            (mix64(mix64(tokens) + np.uint64(order)), bands, text_indices)
        )
        prefixes[concat_ranges(offsets[order:-1:orders], lengths)] = tokens[
            sort_indices[prefix_indices]
        ]
    row_offsets = np.arange(len(sizes) + 1)
    digests = Ragged(
        _unpack_column(manifest, "digests", np.uint8).values,
        _DIGEST_BYTES * row_offsets,
    )
    prefix_lists = pa.ListArray.from_arrays(offsets, prefixes)
    return pa.table(
        {
            "node": manifest["chunk"][0].as_py() + row_offsets[:-1],
            "digest": digests.to_binary(),
            "size": sizes,
            "unique": sizes - shared_counts,
            "prefixes": pa.ListArray.from_arrays(orders * row_offsets, prefix_lists),
        }
    )


def _expand_shared_tokens(
    manifest: pa.Table, responses: pa.Table
) -> tuple[np.ndarray, ...]:
    """Return token, text index and count arrays, with one entry per shared token in each text."""
    token_hashes = _unpack_column(responses, "tokens", np.uint32)
    tokens = (
        np.repeat(
            responses["bucket"].to_numpy().astype(np.uint64), token_hashes.lengths
        )
        << 32
    )
    tokens |= token_hashes.values
    marks = _unpack_column(responses, "marks", np.int32).values
    counts = _unpack_column(responses, "counts", np.uint32).values
    multi_text_rows = np.flatnonzero(marks < 0)
    multi_text_rows = multi_text_rows[np.argsort(tokens[multi_text_rows])]
    manifest_tokens = _unpack_column(manifest, "tokens", np.uint64).values
    matched_rows = multi_text_rows[
        tokens[multi_text_rows].searchsorted(manifest_tokens)
    ]
    rows = np.append(np.flatnonzero(marks >= 0), matched_rows)
    text_indices = np.append(
        marks[marks >= 0], _unpack_column(manifest, "marks", np.int32).values
    )
    return tokens[rows], text_indices, counts[rows]


def _build_message_batch(
    bucket_ids: ArrayLike, chunk_ids: ArrayLike, **payload: ArrayLike
) -> pa.RecordBatch:
    columns = {
        "bucket": pa.array(bucket_ids, pa.int64()),
        "chunk": pa.array(chunk_ids, pa.int64()),
    }
    for name in ("tokens", "marks", "counts", "digests"):
        columns[name] = payload.get(name, pa.nulls(len(columns["bucket"]), pa.binary()))
    return pa.record_batch(columns)


def _unpack_column(messages: pa.Table, name: str, dtype: DTypeLike) -> Ragged:
    return Ragged.from_binary(messages[name].combine_chunks(), dtype)
