"""Word tokenization and shingle hashing for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cardsift.llm.ragged import Ragged, lengths_to_offsets, run_starts

# The shifts and multipliers of the SplitMix64 finaliser.
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def split_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z, split on ASCII whitespace, and return the words and their text indices."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    text_indices = word_lists.value_parent_indices()
    is_nonempty = pc.greater(pc.binary_length(words), 0)
    return words.filter(is_nonempty), text_indices.filter(is_nonempty).to_numpy()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    for shift, multiplier in _MIX_STEPS:
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(multiplier)
    return values


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> Ragged:
    """Return the sorted 64-bit hashes of each text's distinct shingles of ``shingle_size`` words.

    A shorter text yields a single shingle of all its words. A text with no words yields none.
    """
    words, text_indices = split_lowercase_words(texts)
    words = words.dictionary_encode()
    vocab = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, vocab), np.uint64, len(vocab))
    lengths = np.bincount(text_indices, minlength=len(texts))
    padding = np.where(lengths > 0, np.maximum(shingle_size - lengths, 0), 0)
    hashes = np.insert(
        hashes[words.indices.to_numpy()], np.repeat(np.cumsum(lengths), padding), 0
    )

    shingles = np.zeros(max(len(hashes) - shingle_size + 1, 0), np.uint64)
    for offset in range(shingle_size):
        shingles = mix64(shingles + hashes[offset : offset + len(shingles)])
    starts = lengths_to_offsets(lengths + padding)
    counts = np.maximum(lengths + padding - shingle_size + 1, 0)
    sorted_rows = (
        np.sort(shingles[start : start + n])
        for start, n in zip(starts[:-1], counts, strict=True)
    )
    shingle_sets = [row[run_starts(row)] for row in sorted_rows]
    return Ragged(
        np.concatenate([shingles[:0], *shingle_sets]),
        lengths_to_offsets(list(map(len, shingle_sets))),
    )
