"""Subword tokenization with a per-word cache, so that frequent words are encoded only once."""

from __future__ import annotations

import hashlib
import os
import re
from bisect import bisect_left
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from cardsift.llm.ragged import Ragged

# How IDs are packed in the binary ``ids`` columns: little-endian unsigned 32-bit integers.
PACKED_ID = np.dtype("<u4")
ASCII_SPACES = b" \t\n\x0b\x0c\r"

_MAX_VOCABULARY_BYTES = 64 << 20
_REMEMBERED_WORDS = 1_000_000
_WORDS_PER_CALL = 4096
_WORDS_PER_LINE = 64
# A space followed by visible characters that normalization never combines, so offsets stay exact.
_PLAIN_WORD_PATTERN = re.compile(" [!-~À-ÿ]+")
# These encode differently when split if a tokenizer marks text starts or merges across words.
_PROBE_TEXTS = [
    "Of the\tend,  it's in the \n\n 12 3.\r\nÉté ! (a)   b \n",
    " a b",
    "a.\n\nb",
]


def read_vocabulary(name: str) -> bytes:
    """Read a tokenizer file, checking that it is small enough to broadcast.

    ``name`` is a path on the submitting machine. Relative paths resolve against ``TOKENIZER_DIR``.
    """
    path = Path(os.environ.get("TOKENIZER_DIR", "")) / name
    if path.stat().st_size > _MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer file.")
    return path.read_bytes()


def _word_starts(text: Ragged, delimiters: bytes) -> np.ndarray:
    """Return the byte offsets of text boundaries and of delimiters that follow a visible character.

    Skipping a split is always safe, so none is made after a character with lead byte C2 or
    E1 to E3, which covers all non-ASCII whitespace.
    """
    data = text.values
    is_delimiter = np.zeros(256, bool)
    is_delimiter[list(delimiters)] = True
    is_blank = data <= 0x20
    candidates = np.flatnonzero(is_blank[1:] & ~is_blank[:-1]) + 1
    two_back, three_back = (data.take(candidates - lag, mode="clip") for lag in (2, 3))
    is_safe = (
        is_delimiter[data[candidates]]
        & (two_back != 0xC2)
        & ((three_back < 0xE1) | (three_back > 0xE3))
    )
    is_start = np.zeros(len(data) + 1, bool)
    is_start[candidates[is_safe]] = is_start[text.offsets] = True
    return np.flatnonzero(is_start)


class CachedWordEncoder:
    """Encodes texts word by word, keeping each word's token IDs in a bounded cache.

    A word includes its leading whitespace. The result matches encoding whole texts as long as
    no token spans a word boundary.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], Sequence[Sequence[int]]],
        delimiters: bytes,
    ) -> None:
        self._encode_words = encode_words
        self._cut_before = delimiters
        self._words = self._ids = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> Ragged:
        text = Ragged.from_binary(texts)
        starts = _word_starts(text, self._cut_before)
        words = Ragged(text.values, starts).to_binary().dictionary_encode()
        ids = Ragged.from_binary(
            self._ids_of(words.dictionary).take(words.indices), PACKED_ID
        )
        return Ragged(ids.values, ids.offsets[np.searchsorted(starts, text.offsets)])

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return each word's packed IDs, encoding any cache misses. ``words`` must be distinct."""
        if (
            len(self._words) > _REMEMBERED_WORDS
            or self._words.nbytes > 16 * _REMEMBERED_WORDS
        ):
            self._forget_half()
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        self._uses[hits] += 1
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(words.take(misses))
        return self._ids.take(cache_indices)

    def _learn(self, words: pa.Array) -> None:
        ids = [self._ids]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words.slice(start, _WORDS_PER_CALL).cast(pa.string())
            encoded = self._encode_words(batch.to_numpy(zero_copy_only=False).tolist())
            ids.append(Ragged.from_lists(encoded, PACKED_ID).to_binary())
        self._words, self._ids = pa.concat_arrays(
            [self._words, words]
        ), pa.concat_arrays(ids)
        self._uses = np.pad(self._uses, (0, len(words)))

    def _forget_half(self) -> None:
        most_used = np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
        self._words, self._ids = self._words.take(most_used), self._ids.take(most_used)
        self._uses = self._uses[most_used]


class JsonTokenizer:
    """Wraps a ``tokenizers`` file, encoding without added special tokens, truncation or padding.

    Meant to be broadcast: only the file contents are serialized, and each worker reuses its own
    cache across tasks.
    """

    def __init__(self, name: str) -> None:
        self._file = read_vocabulary(name)

    def __getstate__(self) -> dict[str, bytes]:
        return {"_file": self._file}

    @property
    def version(self) -> str:
        """A digest of everything that determines the IDs: the file and the library version."""
        return hashlib.sha256(
            tokenizers.__version__.encode() + b"\0" + self._file
        ).hexdigest()

    @cached_property
    def library(self) -> tokenizers.Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self._file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token IDs of each text, matching the library's output."""
        return self._memo.encode(texts)

    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self.library.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """Encode words, concatenating plain ones into lines to amortize the per-text overhead.

        The library takes as long to set up a text as it does to encode a word.
        """
        plain_words = list(filter(_PLAIN_WORD_PATTERN.fullmatch, words))
        ids_by_word: dict[str, list[int]] = {}
        for line_start in range(0, len(plain_words), _WORDS_PER_LINE):
            line = plain_words[line_start : line_start + _WORDS_PER_LINE]
            encoding = self.library.encode("".join(line), add_special_tokens=False)
            ids, starts = encoding.ids, [start for start, _ in encoding.offsets]
            bounds = [
                bisect_left(starts, offset)
                for offset in accumulate(map(len, line), initial=0)
            ]
            ids_by_word.update(
                zip(
                    line,
                    (ids[start:stop] for start, stop in pairwise(bounds)),
                    strict=True,
                )
            )
        remaining = [word for word in words if word not in ids_by_word]
        ids_by_word.update(zip(remaining, self._encode_each(remaining), strict=True))
        return [ids_by_word[word] for word in words]

    @cached_property
    def _memo(self) -> CachedWordEncoder:
        """An encoder that caches per word, or per text if tokens depend on neighboring words."""
        word_encoder = CachedWordEncoder(self._encode_words, ASCII_SPACES)
        text_encoder = CachedWordEncoder(self._encode_each, b"")
        actual, expected = (
            encoder.encode(pa.array(_PROBE_TEXTS)).values
            for encoder in (word_encoder, text_encoder)
        )
        return word_encoder if np.array_equal(actual, expected) else text_encoder
