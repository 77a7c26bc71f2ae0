"""Exchange clustering (Kneser and Ney, 1993) of words for a class-based bigram model.

Small dense matrices are clustered one move at a time. A full vocabulary is clustered in Spark with
batched moves (Uszkoreit and Brants, 2008). Word bigrams stay on the executors, and only class
assignments and class bigram counts are transferred.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np

from cabcarbon.llm.arrays import is_run_start
from cabcarbon.llm.word_bigrams import (
    BOUNDARY_TOKEN,
    BigramShard,
    WordBigrams,
    pack,
    unpack,
)

_WORDS_AT_ONCE = 1_024
_TABLED_COUNTS = 24
# Per-token gains below this threshold are indistinguishable from rounding error.
_ROUNDING = 1e-13
# Minimum fraction of their individual gains that moves must retain when applied together.
_KEPT_GAIN = 0.25
# If all words moved at once, two neighbours could oscillate, adapting to each other's old class.
_MOVING_SHARE = 0.7
_TRIALS_AT_ONCE = 4
# Safety margin per word occurrence that protects the gain bounds against rounding error.
_BOUND_MARGIN = 1e-4


def optimize_word_classes(
    bigrams: WordBigrams, classes: np.ndarray, n_classes: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Optimize the word ``classes`` and return them with their class bigram counts.

    Each iteration finds every word's best class with all other words fixed. Simultaneous moves can
    cancel out, so a random subset is applied, halved until the likelihood improves enough. Stops
    when the remaining moves would add at most ``tolerance`` to the log likelihood per token.
    """
    transitions = count_class_bigrams(bigrams, classes, n_classes + 1)
    rng = np.random.default_rng(0)
    while True:
        best, gain = _find_best_classes(bigrams, classes, transitions)
        if gain <= tolerance * transitions.sum():
            return classes, transitions
        candidates = rng.permutation(np.flatnonzero(best != classes))
        min_gain_per_move = _KEPT_GAIN * gain / len(candidates)
        candidates = candidates[: round(_MOVING_SHARE * len(candidates))]
        for n_moved, trial_transitions in _generate_move_trials(
            bigrams, classes, transitions, best, candidates
        ):
            actual_gain = _log_likelihood(trial_transitions) - _log_likelihood(
                transitions
            )
            if actual_gain >= min_gain_per_move * n_moved or n_moved == 1:
                break
        classes = classes.copy()
        transitions = trial_transitions
        classes[candidates[:n_moved]] = best[candidates[:n_moved]]


def count_class_bigrams(
    bigrams: WordBigrams, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Count class bigrams in Spark. Distributed equivalent of :func:`class_bigrams`."""
    return bigrams.summed(
        partial(_count_shard_class_bigrams, classes, n_classes), n_classes, n_classes
    )


def _count_shard_class_bigrams(
    classes: np.ndarray, n_classes: int, shard: BigramShard
) -> np.ndarray:
    # Count each bigram once, at its first word. Left contexts go to an extra, discarded row.
    row_offsets = classes[shard.words].astype(np.int64).repeat(2) * n_classes
    n_cells = n_classes**2
    row_offsets[1::2] = n_cells
    cells = row_offsets.repeat(shard.sizes) + classes.take(shard.neighbours)
    return np.bincount(cells, shard.counts, n_cells)[:n_cells].reshape(
        n_classes, n_classes
    )


def _generate_move_trials(
    bigrams: WordBigrams,
    classes: np.ndarray,
    transitions: np.ndarray,
    best: np.ndarray,
    candidates: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the move count and class bigrams for all ``candidates``, their first half, and so on.

    Turn 0 applies the smallest trial, and each later turn adds the remaining moves of the next
    larger one. This evaluates several trials in a single pass over the candidates' bigrams.
    """
    while len(candidates):
        trial_sizes = [len(candidates) >> shift for shift in range(_TRIALS_AT_ONCE)]
        turns = np.full(len(classes), _TRIALS_AT_ONCE, np.uint8)
        for size in trial_sizes:
            turns[candidates[:size]] -= 1
        compute_deltas = partial(
            _compute_transition_deltas, classes, best, turns, len(transitions)
        )
        deltas = bigrams.summed(compute_deltas, _TRIALS_AT_ONCE, *transitions.shape)
        yield from zip(trial_sizes, transitions + deltas.cumsum(axis=0)[::-1])
        candidates = candidates[: trial_sizes[-1] // 2]


def _compute_transition_deltas(
    old: np.ndarray,
    new: np.ndarray,
    turns: np.ndarray,
    n_classes: int,
    shard: BigramShard,
) -> np.ndarray:
    """Compute the change in class bigram counts caused by the shard's moves in each turn."""
    moving = shard.take(np.flatnonzero(turns[shard.words] < _TRIALS_AT_ONCE))
    neighbours = moving.neighbours
    shape = (_TRIALS_AT_ONCE, 2, n_classes, n_classes)
    turn = turns[moving.words].repeat(2)
    side = np.tile(np.uint8([0, 1]), len(moving.words))
    # If both words of a bigram move in the same turn, apply the left word's move first.
    has_moved = turns.take(neighbours) < (turn + side).repeat(moving.sizes)
    neighbour_classes = np.where(has_moved, new.take(neighbours), old.take(neighbours))

    def count_transitions(classes: np.ndarray) -> np.ndarray:
        row_offsets = np.ravel_multi_index(
            (turn, side, classes[moving.words].repeat(2), 0), shape
        )
        return np.bincount(
            row_offsets.repeat(moving.sizes) + neighbour_classes,
            moving.counts,
            np.prod(shape),
        )

    deltas = (count_transitions(new) - count_transitions(old)).reshape(shape)
    return deltas[:, 0] + deltas[:, 1].swapaxes(1, 2)


def _find_best_classes(
    bigrams: WordBigrams, classes: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return each word's best class with all others fixed, and the sum of the individual gains."""
    schema = "words binary, best binary, gain double"
    with bigrams.mapped(
        partial(_find_best_moves, classes, transitions), schema
    ) as moves:
        rows = moves.collect()
    best = classes.copy()
    for row in rows:
        best[unpack(row.words).cumsum()] = unpack(row.best)
    return best, math.fsum(row.gain for row in rows)


def _find_best_moves(
    classes: np.ndarray, transitions: np.ndarray, shards: Iterator[BigramShard]
) -> Iterator[dict]:
    """Yield each shard's improving moves: delta-encoded word IDs, best classes and total gain."""
    n_classes = len(transitions)
    bounds = _GainBounds(transitions)
    compute_gains = _GainCalculator(transitions)
    min_gain = _ROUNDING * transitions.sum()
    for shard in shards:
        may_gain = np.zeros(len(shard.words), bool)
        bucket_starts = np.flatnonzero(
            is_run_start(np.log2(shard.totals, dtype=float).astype(int))
        )
        for span, block in _iter_blocks(shard, bucket_starts):
            may_gain[span] = bounds.may_gain(
                *_count_contexts(classes, n_classes, block), block.totals
            )

        candidates = shard.take(np.flatnonzero(may_gain))
        best = classes[candidates.words]
        best_gains = np.zeros(len(candidates.words))
        for span, block in _iter_blocks(candidates):
            gains = compute_gains(*_count_contexts(classes, n_classes, block))
            best[span], best_gains[span] = gains.argmax(axis=1), gains.max(axis=1)
        moves = np.flatnonzero(best_gains > min_gain)
        moves = moves[np.argsort(candidates.words[moves])]
        id_deltas = np.diff(candidates.words[moves], prepend=0)
        yield {
            "words": [pack(id_deltas)],
            "best": [pack(best[moves])],
            "gain": [best_gains[moves].sum()],
        }


def _iter_blocks(
    shard: BigramShard, splits: Iterable[int] = ()
) -> Iterator[tuple[slice, BigramShard]]:
    """Yield ``(slice, block)`` pairs of bounded size, also starting a block at each split index."""
    n_words = len(shard.words)
    for start, end in pairwise(
        sorted({*range(0, n_words, _WORDS_AT_ONCE), *splits, n_words})
    ):
        yield slice(start, end), shard.between(start, end)


def _count_contexts(
    classes: np.ndarray, n_classes: int, block: BigramShard
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's neighbour counts by class, its self-loop count and its current class.

    Self-loops (a word following itself) are excluded from the neighbour counts.
    """
    n_words = len(block.words)
    width = 2 * n_classes
    counts = block.counts
    cells = np.arange(0, n_words * width, n_classes).repeat(block.sizes)
    cells += classes.take(block.neighbours)
    contexts = np.bincount(cells, counts, n_words * width)
    self_loop_idx = np.flatnonzero(
        block.neighbours == block.words.repeat(2).repeat(block.sizes)
    )
    contexts[cells[self_loop_idx]] -= counts[self_loop_idx]
    self_loops = (
        np.bincount(cells[self_loop_idx] // width, counts[self_loop_idx], n_words) / 2
    )
    return (
        contexts.reshape(n_words, width),
        self_loops,
        classes[block.words].astype(np.int64),
    )


class _GainBounds:
    """Prunes most words that have no improving move, using a single matrix product.

    ``n log n`` is convex, so each bigram added to a cell gains at most the mean slope over the
    largest possible increase, and each one removed costs at least the mean slope over the largest
    possible decrease. A word with an improving move is never pruned.
    """

    def __init__(self, transitions: np.ndarray) -> None:
        self._lines = np.hstack([transitions, transitions.T])
        self._of_size = _nlogn_delta(transitions.sum(axis=1, keepdims=True), 1)
        self._by_reach: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def may_gain(
        self,
        contexts: np.ndarray,
        self_loops: np.ndarray,
        old: np.ndarray,
        totals: np.ndarray,
    ) -> np.ndarray:
        """Flag words that might gain from a move. Bounds are tightest for similar ``totals``."""
        upper, lower = self._slopes(2 << (int(totals.max()) - 1).bit_length())
        insertion_gain = upper @ contexts.T
        removal_cost = np.vecdot(lower.take(old, axis=0), contexts)
        # A self-loop falls on the diagonal and counts twice in the class size term, once per side.
        self_loop_idx = np.flatnonzero(self_loops)
        size_slopes = self._of_size.ravel()
        insertion_gain[:, self_loop_idx] += np.outer(
            upper.diagonal() - size_slopes, self_loops[self_loop_idx]
        )
        removal_cost += (lower.diagonal() - size_slopes)[old] * self_loops
        insertion_gain[BOUNDARY_TOKEN] = insertion_gain[old, np.arange(len(old))] = (
            -np.inf
        )
        return (insertion_gain.max(axis=0) > removal_cost - _BOUND_MARGIN * totals) & (
            old != BOUNDARY_TOKEN
        )

    def _slopes(self, max_delta: int) -> tuple[np.ndarray, np.ndarray]:
        """Return upper and lower per-neighbour gain bounds for cell changes up to ``max_delta``."""
        if max_delta not in self._by_reach:
            removed = self._lines.clip(1, max_delta)
            upper = _nlogn_delta(self._lines, max_delta) / max_delta
            lower = -_nlogn_delta(self._lines, -removed) / removed
            self._by_reach[max_delta] = upper - self._of_size, lower - self._of_size
        return self._by_reach[max_delta]


class _GainCalculator:
    """Computes exact move gains. Most counts are small, so their deltas use lookup tables."""

    def __init__(self, transitions: np.ndarray) -> None:
        self._sizes = transitions.sum(axis=1)
        self._within = transitions.diagonal()
        self._lines = np.vstack([transitions.T, transitions])
        small_counts = np.arange(_TABLED_COUNTS)[:, None]
        self._by_count = _nlogn_delta(self._lines, small_counts[:, None]).copy()
        self._by_total = 2 * _nlogn_delta(self._sizes, small_counts)

    def __call__(
        self, contexts: np.ndarray, self_loops: np.ndarray, old: np.ndarray
    ) -> np.ndarray:
        """Return the log likelihood gain of moving one word (row) from ``old`` to a class (column).

        Each row of ``contexts`` holds right, then left, neighbour counts by class, less self-loops.
        """
        n_classes = len(self._sizes)
        words = np.arange(len(old))
        cells = np.flatnonzero(contexts > 0)
        rows = cells // (2 * n_classes)
        counts = contexts.take(cells)
        columns = cells - 2 * n_classes * rows
        totals = (
            np.bincount(rows, counts * (columns < n_classes), len(old)) + self_loops
        )
        gains = self._of_joining(rows, columns, counts, totals)

        # The four cells where the old and new classes' rows and columns intersect change twice.
        right, left = np.hsplit(contexts, 2)
        old_right = right[words, old]
        old_left = left[words, old]
        old_transitions = self._lines.take(columns * n_classes + old[rows])
        removal_deltas = _nlogn_delta(old_transitions, -counts)
        gains += (
            np.bincount(rows, removal_deltas, len(old))
            - 2 * _nlogn_delta(self._sizes[old], -totals)
            + _joint_nlogn_delta(self._within[old], -old_right, -old_left, -self_loops)
        )[:, None]
        on_both_sides = (right > 0) & (left > 0)
        on_both_sides[self_loops > 0] = True
        word, new = np.divmod(np.flatnonzero(on_both_sides), n_classes)
        side_counts = right[word, new], left[word, new]
        gains[word, new] += _joint_nlogn_delta(
            self._within[new], *side_counts, self_loops[word]
        )
        for added, side_mask in (
            (old_right, columns >= n_classes),
            (old_left, columns < n_classes),
        ):
            idx = np.flatnonzero(side_mask & (added > 0)[rows])
            correction = (
                _nlogn_delta(old_transitions[idx] + added[rows[idx]], -counts[idx])
                - removal_deltas[idx]
            )
            gains[rows[idx], columns[idx] % n_classes] += correction
        gains[words, old] = gains[:, BOUNDARY_TOKEN] = gains[old == BOUNDARY_TOKEN] = 0
        return gains

    def _of_joining(
        self,
        rows: np.ndarray,
        columns: np.ndarray,
        counts: np.ndarray,
        totals: np.ndarray,
    ) -> np.ndarray:
        """Compute insertion gains, treating each class's row, column and size independently."""
        n_contexts, n_classes = self._lines.shape
        singletons = np.zeros((len(totals), n_contexts))
        singletons.put(rows * n_contexts + columns, counts == 1)
        gains = singletons @ self._by_count[1]

        repeated = np.flatnonzero(counts > 1)
        rows = rows[repeated]
        columns = columns[repeated]
        counts = counts[repeated].astype(np.int64)
        lookup = self._by_count.reshape(-1, n_classes)
        is_large = counts >= _TABLED_COUNTS
        deltas = lookup.take(counts * n_contexts + columns, axis=0, mode="clip")
        deltas[is_large] = _nlogn_delta(
            self._lines[columns[is_large]], counts[is_large, None]
        )
        run_starts = np.flatnonzero(is_run_start(rows))
        gains[rows[run_starts]] += np.add.reduceat(deltas, run_starts)

        size_deltas = self._by_total.take(totals.astype(np.int64), axis=0, mode="clip")
        is_large = totals >= _TABLED_COUNTS
        size_deltas[is_large] = 2 * _nlogn_delta(self._sizes, totals[is_large, None])
        gains -= size_deltas
        return gains


def _joint_nlogn_delta(
    counts: np.ndarray,
    delta: np.ndarray,
    other: np.ndarray,
    extra: np.ndarray | int = 0,
) -> np.ndarray:
    """Return the joint :func:`_nlogn_delta` minus the separate ones for ``delta`` and ``other``."""
    return _nlogn_delta(counts + delta, other + extra) - _nlogn_delta(counts, other)


def _log_likelihood(transitions: np.ndarray) -> float:
    """Compute the part of the log likelihood that depends on the class assignments."""
    sizes = transitions.sum(axis=1)
    return (
        _nlogn_delta(0 * transitions, transitions).sum()
        - 2 * _nlogn_delta(0 * sizes, sizes).sum()
    )


def cluster_by_exchange(
    bigrams: np.ndarray, n_classes: int, max_sweeps: int = 10
) -> np.ndarray:
    """Assign each token a class, where ``bigrams[i, j]`` counts token ``i`` followed by ``j``.

    Token 0 is the text boundary and the only member of class 0. Each sweep moves every other token
    to the class in 1 to ``n_classes`` that maximizes the bigram likelihood. Stops on convergence
    or after ``max_sweeps``.
    """
    counts = bigrams.sum(axis=1)
    by_frequency = 1 + np.argsort(-counts[1:], kind="stable")
    classes = np.zeros(len(counts), np.int64)
    classes[by_frequency] = 1 + np.arange(len(by_frequency)) % n_classes
    transitions = class_bigrams(bigrams, classes, n_classes + 1)
    for _ in range(max_sweeps):
        previous_classes = classes.copy()
        for token in by_frequency[counts[by_frequency] > 0]:
            _move_to_best_class(token, bigrams, classes, transitions)
        if np.array_equal(classes, previous_classes):
            break
    return classes


def class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Aggregate token bigram counts into class bigram counts."""
    membership = np.eye(n_classes)[classes]
    return membership.T @ bigrams @ membership


def _move_to_best_class(
    token: int, bigrams: np.ndarray, classes: np.ndarray, transitions: np.ndarray
) -> None:
    old = classes[token]
    self_loops = bigrams[token, token]
    right = np.bincount(classes, bigrams[token], len(transitions))
    left = np.bincount(classes, bigrams[:, token], len(transitions))
    count = right.sum()
    right[old] -= self_loops
    left[old] -= self_loops

    def update_transitions(class_id: int, sign: int) -> None:
        transitions[class_id] += sign * right
        transitions[:, class_id] += sign * left
        transitions[class_id, class_id] += sign * self_loops

    update_transitions(old, -1)
    sizes = transitions.sum(axis=1) + left
    diagonal = transitions.diagonal()
    gains = (
        _nlogn_delta(transitions, right).sum(axis=1)
        + _nlogn_delta(transitions, left[:, None]).sum(axis=0)
        + _nlogn_delta(diagonal + right, left + self_loops)
        - _nlogn_delta(diagonal, left)
        - 2 * _nlogn_delta(sizes, count)
    )
    best = 1 + gains[1:].argmax()
    classes[token] = best if gains[best] > gains[old] else old
    update_transitions(classes[token], +1)


def _nlogn_delta(counts: np.ndarray, delta: np.ndarray) -> np.ndarray:
    """Return the change in ``n log n`` when ``delta`` is added to each count ``n``."""
    total = counts + delta
    return total * np.log(total.clip(min=1)) - counts * np.log(counts.clip(min=1))
