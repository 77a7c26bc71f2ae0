"""NumPy building blocks for the work that tasks do on a batch of texts."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_PRODUCT_CELLS = 1 << 18


def mix64(values: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each unsigned 64-bit value. No two values share one."""
    mixed = values ^ (values >> 30)
    mixed *= _HASH_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _HASH_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where runs of the given sizes start when laid end to end, followed by their total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of runs of the given sizes: its run, and its place within that run."""
    runs = np.repeat(np.arange(len(sizes)), sizes)
    return runs, np.arange(len(runs)) - sizes_to_offsets(sizes)[runs]


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first or differs from the one before it."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and how often each occurs."""
    ordered = np.sort(values)
    firsts = np.flatnonzero(is_run_start(ordered))
    return ordered[firsts], np.diff(firsts, append=len(ordered))


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts without nulls, end to end, and the offsets that divide them."""
    wide = texts.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(wide) + 1, 8 * wide.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of :func:`utf8_bytes`. The bytes are not copied."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Ranges of ``data``, which may overlap, as byte strings."""
    views = pa.LargeListViewArray.from_arrays(starts, lengths, pa.array(data))
    return binary_array(views.flatten().to_numpy(), sizes_to_offsets(lengths))


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def read_at_byte_offsets(data: np.ndarray, dtype: str) -> np.ndarray:
    """The value of type ``dtype`` that starts at each byte. Bytes past the end read as zero."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """A 64-bit hash of the bytes of each range. Ranges must not be empty."""
    n_chunks = (lengths + 7) >> 3
    ranges, places = expand_runs(n_chunks)
    unused_bits = 8 * np.maximum(8 * (places + 1) - lengths[ranges], 0)
    chunks = read_at_byte_offsets(data, "<u8")[
        starts[ranges] + 8 * places
    ] << unused_bits.view(np.uint64)
    terms = mix64(chunks + places.view(np.uint64) * GOLDEN_RATIO_64)
    return mix64(
        np.add.reduceat(terms, sizes_to_offsets(n_chunks)[:-1])
        + lengths.astype(np.uint64)
    )


@dataclass(frozen=True)
class SparseMatrix:
    """The non-zero cells of a matrix, ordered by row. Cells that are listed twice add up."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        product = np.zeros((self.shape[0], dense.shape[1]), dense.dtype)
        step = _PRODUCT_CELLS // max(dense.shape[1], 1)
        for start in range(0, len(self.rows), step):
            cells = slice(start, start + step)
            terms = dense.take(self.columns[cells], axis=0)
            terms *= self.values[cells, None]
            firsts = np.flatnonzero(is_run_start(self.rows[cells]))
            product[self.rows[cells][firsts]] += np.add.reduceat(terms, firsts)
        return product

    def transposed(self) -> Self:
        order = np.argsort(self.columns, kind="stable")
        cells = self.columns[order], self.rows[order], self.values[order]
        return type(self)(self.shape[::-1], *cells)

    def dense_columns(self, first: int, n_columns: int) -> np.ndarray:
        """A block of neighbouring columns as an ordinary matrix."""
        block = np.zeros((self.shape[0], n_columns), self.values.dtype)
        inside = np.flatnonzero(
            (self.columns >= first) & (self.columns < first + n_columns)
        )
        cells = self.rows[inside] * n_columns + self.columns[inside] - first
        np.add.at(block.reshape(-1), cells, self.values[inside])
        return block
