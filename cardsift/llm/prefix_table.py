"""Left-to-right byte-pair encoding (BPE) segmentation, without applying merges to the text.

This relies on two properties. First, any prefix of a BPE encoding that ends on a token boundary is
the BPE encoding of its own text. Second, a token sequence is a valid BPE encoding if and only if
every adjacent pair is *compatible*: encoding the pair's concatenated text yields the same two
tokens. Each text prefix therefore has exactly one possible last token, which is stored in a table.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise

import ahocorasick

_NO_MERGE_RANK = math.inf


class PrefixTable:
    """BPE segmenter equivalent to repeatedly merging the lowest-rank pair, leftmost first."""

    def __init__(self, ranks: Mapping[str, float]) -> None:
        """``ranks`` maps every piece to its merge rank. Lower ranks are merged first."""
        self._ranks = ranks
        self._automaton = ahocorasick.Automaton()
        for piece in ranks:
            self._automaton.add_word(piece, (piece, len(piece)))
        self._automaton.make_automaton()
        self._history = lru_cache(1 << 16)(self._replay)
        self._compatible = lru_cache(1 << 18)(self._test_pair)

    def segment(self, text: str) -> list[str]:
        """Split ``text`` into pieces. Each out-of-vocabulary character becomes its own piece."""
        # last_token[i] is the last token of text[: i + 1]; index -1 is a start-of-text sentinel.
        last_token = [*text, ""]
        is_compatible, resolved_end = self._compatible, -1
        for end, (piece, length) in self._automaton.iter(text):
            if (
                end != resolved_end
                and length > 1
                and is_compatible(last_token[end - length], piece)
            ):
                last_token[end], resolved_end = piece, end
        pieces, end = [], len(text) - 1
        while end >= 0:
            pieces.append(last_token[end])
            end -= len(last_token[end])
        return pieces[::-1]

    def _replay(self, piece: str) -> list[tuple[float, str, str]] | None:
        """Return a piece's merge history as (next merge rank, first symbol, last symbol) states.

        Return None if the piece is unreachable because merging its characters doesn't produce it.
        """
        symbols, states = list(piece), []
        while len(symbols) > 1:
            ranks = [
                self._ranks.get(left + right, _NO_MERGE_RANK)
                for left, right in pairwise(symbols)
            ]
            min_rank = min(ranks)
            if min_rank == _NO_MERGE_RANK:
                return None
            states.append((min_rank, symbols[0], symbols[-1]))
            index = ranks.index(min_rank)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return [*states, (_NO_MERGE_RANK, piece, piece)]

    def _test_pair(self, left: str, right: str) -> bool:
        """Return whether two adjacent pieces both form before any merge crosses their boundary."""
        right_states = self._history(right)
        if right_states is None or not left:
            return right_states is not None
        left_states = self._history(left)
        i = j = 0
        while True:
            left_rank, _, left_symbol = left_states[i]
            right_rank, right_symbol, _ = right_states[j]
            boundary_rank = self._ranks.get(left_symbol + right_symbol, _NO_MERGE_RANK)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == _NO_MERGE_RANK:
                return True
            if left_rank <= right_rank:
                i += 1
            else:
                j += 1
