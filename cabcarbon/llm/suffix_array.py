"""Blockwise suffix sorting with a difference cover (Karkkainen, 2007).

A sample of suffixes, starting at a few fixed remainders modulo ``PERIOD``, is ranked first. The
remainders form a difference cover: for any two positions, some offset below ``PERIOD`` shifts both
into the sample. Two suffixes that share their first ``PERIOD`` bytes can therefore be ordered by
one comparison of sample ranks, however long their common prefix is. The suffix array is produced
bucket by bucket, so only one bucket's sort keys are in memory at a time.
"""

from collections.abc import Iterator

import numpy as np

from cabcarbon.llm.arrays import read_at_byte_offsets, is_run_start

PERIOD = 32
# A minimum-size difference cover modulo 32.
COVER = np.array([0, 1, 2, 3, 7, 11, 19])

_REMAINDERS = np.arange(PERIOD)
_PLACE_IN_COVER = np.searchsorted(COVER, _REMAINDERS)
_IS_SAMPLED_AFTER = np.isin((_REMAINDERS[:, None] + _REMAINDERS) % PERIOD, COVER)
# For each pair of remainders, the smallest offset that shifts both into the cover.
_COMMON_STEP = (_IS_SAMPLED_AFTER[:, None] & _IS_SAMPLED_AFTER).argmax(axis=2)


def sort_suffixes(
    text: np.ndarray,
    positions: np.ndarray,
    bucket_size: int = 1 << 14,
    together: int = 8,
) -> Iterator[np.ndarray]:
    """Yield ``positions`` sorted by suffix, in buckets of about ``bucket_size``.

    Suffixes that share their first ``together`` bytes are always in the same bucket.
    """
    prefixes = read_at_byte_offsets(text, f"S{PERIOD}")
    partition_keys = read_at_byte_offsets(text, ">u8" if together >= 8 else "u1")
    sample = _CoverSample(prefixes, partition_keys, bucket_size)
    rng = np.random.default_rng(0)
    for bucket in _partition_suffixes(partition_keys, positions, bucket_size):
        ordering = _PartialSuffixOrder(*_sort_by_prefix(prefixes, bucket))
        while len(ordering.tied):
            # Run one quicksort partition step on all tied groups at once.
            tied_positions = ordering.positions[ordering.tied]
            group_starts = np.flatnonzero(is_run_start(ordering.ranks[ordering.tied]))
            group_sizes = np.diff(group_starts, append=len(tied_positions))
            pivots = np.repeat(
                tied_positions[group_starts + rng.integers(group_sizes)], group_sizes
            )
            ordering.split(sample.compare(tied_positions, pivots))
        yield ordering.positions


def _partition_suffixes(
    partition_keys: np.ndarray, positions: np.ndarray, bucket_size: int
) -> list[np.ndarray]:
    """Range-partition ``positions`` using splitters sampled from their suffixes' leading bytes."""
    keys = partition_keys[positions].astype(np.uint64)
    samples_per_bucket = min(bucket_size, 64)
    splitters = np.sort(keys[:: bucket_size // samples_per_bucket])[
        ::samples_per_bucket
    ]
    bucket_ids = np.searchsorted(splitters, keys).astype(
        np.min_scalar_type(len(splitters))
    )
    grouped = positions[np.argsort(bucket_ids, kind="stable")]
    return [
        bucket
        for bucket in np.split(grouped, np.cumsum(np.bincount(bucket_ids)))
        if len(bucket)
    ]


def _sort_by_prefix(
    prefixes: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``positions`` sorted by ``PERIOD``-byte prefix, and a mask of where it changes."""
    keys = prefixes[positions]
    order = np.argsort(keys)
    return positions[order], is_run_start(keys[order])


class _PartialSuffixOrder:
    """Sorted suffixes with unresolved ties.

    ``ranks`` maps each index to the first index of its tied group, and ``tied`` lists the indices
    in groups with more than one member.
    """

    def __init__(self, positions: np.ndarray, is_group_start: np.ndarray) -> None:
        self.positions = positions
        self.ranks = np.empty(len(positions), np.int64)
        self._regroup(np.arange(len(positions)), is_group_start)

    def split(self, keys: np.ndarray) -> None:
        """Sort each tied group by its members' 32-bit ``keys``."""
        keys = (self.ranks[self.tied] << 32) + keys
        order = np.argsort(keys)
        self.positions[self.tied] = self.positions[self.tied[order]]
        self._regroup(self.tied, is_run_start(keys[order]))

    def _regroup(self, indices: np.ndarray, is_group_start: np.ndarray) -> None:
        self.ranks[indices] = np.maximum.accumulate(indices * is_group_start)
        self.tied = indices[~(is_group_start & np.append(is_group_start[1:], True))]


class _CoverSample:
    """Relative ranks of the sampled suffixes, computed by prefix doubling."""

    def __init__(
        self, prefixes: np.ndarray, partition_keys: np.ndarray, bucket_size: int
    ) -> None:
        self._length = len(prefixes)
        sampled = (np.arange(0, self._length, PERIOD)[:, None] + COVER).ravel()
        self._ranks = np.zeros(len(sampled), np.int32)
        buckets = _partition_suffixes(
            partition_keys, sampled[sampled < self._length], bucket_size
        )
        if not buckets:
            return
        parts = zip(*(_sort_by_prefix(prefixes, bucket) for bucket in buckets))
        ordering = _PartialSuffixOrder(*map(np.concatenate, parts))
        self._ranks[self._slots(ordering.positions)] = ordering.ranks
        prefix_length = PERIOD
        while len(tied_idx := ordering.tied):
            ordering.split(self._rank(ordering.positions[tied_idx] + prefix_length))
            self._ranks[self._slots(ordering.positions[tied_idx])] = ordering.ranks[
                tied_idx
            ]
            prefix_length *= 2

    def compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffix pairs that share their first ``PERIOD`` bytes, returning -1, 0 or 1."""
        step = _COMMON_STEP[left % PERIOD, right % PERIOD]
        return np.sign(self._rank(left + step) - self._rank(right + step))

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        """Look up ranks, which are negative past the end of the text so shorter suffixes sort first."""
        ranks = self._ranks.take(self._slots(positions), mode="clip")
        return np.where(positions < self._length, ranks, self._length - 1 - positions)

    @staticmethod
    def _slots(positions: np.ndarray) -> np.ndarray:
        return positions // PERIOD * len(COVER) + _PLACE_IN_COVER[positions % PERIOD]
