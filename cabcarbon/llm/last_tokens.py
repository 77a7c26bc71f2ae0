"""Linear-time byte-pair encoding (BPE) of words using a last-token table.

Repeatedly merging the highest-scoring pair yields the unique tokenisation in which every adjacent
token pair is compatible, meaning that encoding its text alone gives the same pair. Each prefix of
a word therefore has exactly one last token. An automaton lists the tokens ending at that position,
and only one is compatible with the last token of the preceding prefix. Token ids are recovered by
backtracking through the table, so the running time is linear in the word length.
"""

import math
from collections.abc import Callable
from functools import cache, cached_property, lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from cabcarbon.llm.arrays import GOLDEN_RATIO_64
from cabcarbon.llm.piece_model import PieceType, PieceModel

# Sentinel for the empty prefix and for positions where no token ends.
_NO_TOKEN = 0
_NO_MERGE_SCORE = -math.inf
_MIN_VECTORIZED_WORDS = 32


class _MergeStep(NamedTuple):
    """One step in a token's merge sequence: its boundary symbols and the next merge's score."""

    first: str
    last: str
    next_score: float


class _PairCache:
    """Applies a binary function on small integers to arrays, memoised in a fixed-size cache."""

    _BITS = 20

    def __init__(self, function: Callable[[int, int], int]) -> None:
        self.of_one = lru_cache(1 << 16)(function)
        self._function, self._entries = function, np.full(1 << self._BITS, -1)

    def __call__(self, firsts: np.ndarray, seconds: np.ndarray) -> np.ndarray:
        keys = firsts.astype(np.int64) << self._BITS | seconds
        slots = (keys.view(np.uint64) * GOLDEN_RATIO_64 >> 64 - self._BITS).view(
            np.int64
        )
        entries = self._entries[slots]
        if len(misses := np.flatnonzero(entries >> self._BITS != keys)):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            values = [
                self._function(*divmod(key, 1 << self._BITS))
                for key in new_keys.tolist()
            ]
            self._entries[slots[misses]] = entries[misses] = (
                new_keys << self._BITS | values
            )[inverse]
        return entries & (1 << self._BITS) - 1


class WordEncoder:
    """BPE encoder that matches tokens on UTF-8 bytes with an Aho-Corasick automaton.

    Tokens reachable by merging are indexed from 1. The automaton's state is the longest suffix of
    the input so far that is also a prefix of some token.
    """

    def __init__(self, model: PieceModel) -> None:
        ids = {piece.text: piece_id for piece_id, piece in enumerate(model.pieces)}
        self._scores = {
            text: score
            for text, score, kind in model.pieces
            if kind == PieceType.NORMAL
        }
        self._texts = [
            "",
            *(t for t in self._scores if self._making_of(t)[-1].first == t),
        ]
        self._ids = np.array([ids.get(text, -1) for text in self._texts], np.int32)
        self._byte_ids = np.array(
            [ids[f"<0x{byte:02X}>"] for byte in range(256)], np.int32
        )

        tokens = {text.encode(): token for token, text in enumerate(self._texts)}
        self._prefixes = sorted(
            {utf8[:n] for utf8 in tokens for n in range(len(utf8) + 1)}
        )
        self._states = {prefix: state for state, prefix in enumerate(self._prefixes)}
        self._lengths = np.array([len(utf8) or 1 for utf8 in tokens])
        self._longest = np.array(
            [_find_longest_suffix(prefix, tokens) for prefix in self._prefixes]
        )
        self._shorter = np.array(
            [_find_longest_suffix(utf8[1:], tokens) for utf8 in tokens]
        )

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words in ``data``, delimited by ``offsets``, as token ids and token offsets."""
        table = self._last_tokens(data, offsets)
        is_end = np.zeros(len(data), bool)
        starts, positions = offsets[:-1], offsets[1:] - 1
        while len(positions):
            is_end[positions] = True
            positions -= self._lengths[table[positions]]
            starts, positions = (
                starts[positions >= starts],
                positions[positions >= starts],
            )
        ends = np.flatnonzero(is_end)
        tokens = table[ends]
        ids = np.where(
            tokens == _NO_TOKEN, self._byte_ids[data[ends]], self._ids[tokens]
        )
        return ids, np.searchsorted(ends, offsets)

    def _last_tokens(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Build the last-token table byte by byte, vectorised across words while enough remain."""
        table = np.full(len(data), _NO_TOKEN, np.int32)
        starts, ends, depth = offsets[:-1], offsets[1:], 0
        states = np.zeros(len(starts), np.int64)
        while len(starts) >= _MIN_VECTORIZED_WORDS:
            positions, depth = starts + depth, depth + 1
            states = self._advance(states, data[positions])
            tokens = self._longest[states]
            while len(positions):
                table[positions], lengths = tokens, self._lengths[tokens]
                prev_tokens = np.where(
                    lengths < depth, table[positions - lengths], _NO_TOKEN
                )
                incompatible = np.flatnonzero(self._clash(prev_tokens, tokens))
                positions = positions[incompatible]
                tokens = self._shorter[tokens[incompatible]]
            active = np.flatnonzero(starts + depth < ends)
            starts = starts[active]
            ends = ends[active]
            states = states[active]
        for start, end in zip(starts, ends):
            table[start:end] = self._last_tokens_of_one(data[start:end].tobytes())
        return table

    def _last_tokens_of_one(self, word: bytes) -> list[int]:
        table, state = [_NO_TOKEN], 0
        for byte in word:
            state = self._advance.of_one(state, byte)
            token = self._longest.item(state)
            while self._clash.of_one(table[-self._lengths.item(token)], token):
                token = self._shorter.item(token)
            table.append(token)
        return table[1:]

    def _making_of(self, text: str) -> list[_MergeStep]:
        symbols, steps = list(text), []
        while True:
            scores = [
                self._scores.get(left + right, _NO_MERGE_SCORE)
                for left, right in pairwise(symbols)
            ]
            best_score = max(scores, default=_NO_MERGE_SCORE)
            steps.append(_MergeStep(symbols[0], symbols[-1], best_score))
            if best_score == _NO_MERGE_SCORE:
                return steps
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]

    # Both caches are initialised lazily, so each worker builds its own.

    @cached_property
    def _advance(self) -> _PairCache:
        def next_state(state: int, byte: int) -> int:
            return _find_longest_suffix(
                self._prefixes[state] + bytes([byte]), self._states
            )

        return _PairCache(next_state)

    @cached_property
    def _clash(self) -> _PairCache:
        get_merge_steps = cache(lambda token: self._making_of(self._texts[token]))

        def merges_across_boundary(left: int, right: int) -> bool:
            """Return whether a merge crosses the token boundary before both tokens are complete.

            Ties go to the leftmost merge.
            """
            if _NO_TOKEN in (left, right):
                return False
            left_steps = iter(get_merge_steps(left))
            right_steps = iter(get_merge_steps(right))
            left_step = next(left_steps)
            right_step = next(right_steps)
            while True:
                boundary_score = self._scores.get(
                    left_step.last + right_step.first, _NO_MERGE_SCORE
                )
                if (
                    boundary_score > left_step.next_score
                    and boundary_score >= right_step.next_score
                ):
                    return True
                if right_step.next_score > left_step.next_score:
                    right_step = next(right_steps)
                elif left_step.next_score > _NO_MERGE_SCORE:
                    left_step = next(left_steps)
                else:
                    return False

        return _PairCache(merges_across_boundary)


def _find_longest_suffix(text: bytes, ids: dict[bytes, int]) -> int:
    """Return the id of the longest suffix of ``text`` in ``ids``, which must contain the empty key."""
    while text not in ids:
        text = text[1:]
    return ids[text]
