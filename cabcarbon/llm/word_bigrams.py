"""Word bigram counts for a corpus, stored as a sharded Spark DataFrame.

Word IDs start at 1, and 0 is the boundary token between texts. Word ``w`` belongs to shard
``w % n_shards``. A shard is one compressed row with the left and right neighbours of its words.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.llm.arrays import sizes_to_offsets, is_run_start, count_values
from cabcarbon.llm.tasks import partition_by_group
from cabcarbon.session import checkpoint, share

BOUNDARY_TOKEN = 0
TOKENS_PER_SHARD = 1_500_000
_MIN_TOKENS_PER_TASK = 100_000
# Starting a task costs about as much as a pass over one shard.
_SHARDS_PER_TASK = 5


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers, splitting them into byte planes so that zeros form runs."""
    n_planes = max(-(-int(values.max(initial=0)).bit_length() // 8), 1)
    planes = (
        values.astype("<i8", copy=False)
        .view(np.uint8)
        .reshape(-1, 8)[:, :n_planes]
        .T.copy()
    )
    header = bytes([n_planes]) + planes.size.to_bytes(7, "little")
    return header + pa.compress(planes, "zstd", asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    """Decompress packed integers into the narrowest dtype that holds them."""
    buffer = pa.decompress(packed[8:], int.from_bytes(packed[1:8], "little"), "zstd")
    *low_planes, high_plane = np.frombuffer(buffer, np.uint8).reshape(packed[0], -1)
    values = high_plane.astype(
        np.min_scalar_type(256 ** len(low_planes)) if len(low_planes) < 4 else np.int64
    )
    for plane in reversed(low_planes):
        values <<= 8
        values |= plane
    return values


@dataclass(frozen=True)
class BigramShard:
    """Neighbour counts in a CSR-like layout, with ``words`` sorted by ascending ``totals``.

    Row ``2 * i`` holds the right context of the ``i``-th word and ``2 * i + 1`` its left context.
    ``neighbours`` and ``counts`` concatenate the rows, and ``sizes`` gives each row's length.
    """

    words: np.ndarray
    totals: np.ndarray
    sizes: np.ndarray
    neighbours: np.ndarray
    counts: np.ndarray

    SCHEMA = (
        "words binary, totals binary, sizes binary, neighbours binary, counts binary"
    )

    @cached_property
    def offsets(self) -> np.ndarray:
        """Start offset of each word's neighbours, followed by the final end offset."""
        return sizes_to_offsets(self.sizes)[::2]

    def between(self, start: int, end: int) -> Self:
        """Return a zero-copy slice of the words at indices ``start:end``."""
        return self._part(
            slice(start, end), slice(self.offsets[start], self.offsets[end])
        )

    def take(self, indices: np.ndarray) -> Self:
        lengths = np.diff(self.offsets)[indices]
        shifts = (self.offsets[indices] - sizes_to_offsets(lengths)[:-1]).repeat(
            lengths
        )
        return self._part(indices, shifts + np.arange(len(shifts)))

    def _part(
        self, word_idx: slice | np.ndarray, neighbour_idx: slice | np.ndarray
    ) -> Self:
        word_arrays = (
            self.words[word_idx],
            self.totals[word_idx],
            self.sizes.reshape(-1, 2)[word_idx].ravel(),
        )
        return type(self)(
            *word_arrays, self.neighbours[neighbour_idx], self.counts[neighbour_idx]
        )


class WordBigrams:
    """Counts bigrams in chunks of complete texts, each text ending with the boundary token.

    Args:
        chunks: a ``chunk`` key and packed ``tokens``, encoded with chunk-local word codes.
        word_id_map: maps each ``chunk`` and 1-based ``code`` to a global word ID, ``number``.
        n_words: the highest word ID.
        n_tokens: approximate token count, used to choose the number of shards.
    """

    _SCHEMA = "group int, gaps binary, counts binary"

    def __init__(
        self, chunks: DataFrame, word_id_map: DataFrame, n_words: int, n_tokens: int
    ) -> None:
        n_cores = chunks.sparkSession.sparkContext.defaultParallelism
        min_shards = min(n_cores, 1 + n_tokens // _MIN_TOKENS_PER_TASK)
        n_shards = max(math.ceil(n_tokens / TOKENS_PER_SHARD), min_shards)
        id_bits = n_words.bit_length()
        words_per_shard = n_words // n_shards + 1
        # Each integer key encodes a word's shard, its index in the shard, the side and a neighbour.
        shard_starts = np.array(
            [i * words_per_shard << id_bits + 1 for i in range(n_shards + 1)], np.int64
        )

        def count_chunk_bigrams(chunk: pa.Table, vocab: pa.Table) -> pa.Table:
            code_to_id = np.full(len(vocab) + 1, BOUNDARY_TOKEN, np.int64)
            code_to_id[vocab["code"].to_numpy()] = vocab["number"].to_numpy()
            codes = unpack(chunk["tokens"][0].as_py()).astype(np.int64)
            tokens = code_to_id[codes]
            prefixes = (
                shard_starts[code_to_id % n_shards]
                + (code_to_id // n_shards << id_bits + 1)
            )[codes]
            side_keys = prefixes + np.roll(tokens, -1), prefixes + (
                1 << id_bits
            ) + np.roll(tokens, 1)
            keys, counts = count_values(np.concatenate(side_keys))
            splits = np.searchsorted(keys, shard_starts[1:-1])
            parts = enumerate(zip(np.split(keys, splits), np.split(counts, splits)))
            return pa.Table.from_batches(
                [
                    _serialize_counts(i, part - shard_starts[i], n)
                    for i, (part, n) in parts
                    if len(n)
                ]
            )

        def build_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts, n_buffered = [], 0
            for shard_id, keys, counts in _deserialize_counts(batches):
                parts.append((keys, counts))
                n_buffered += len(keys)
                if n_buffered > max(TOKENS_PER_SHARD, len(parts[0][0])):
                    parts, n_buffered = [_merge_counts(parts)], 0
            keys, counts = _merge_counts(parts)
            sizes = np.bincount(keys >> id_bits)
            words = shard_id + n_shards * np.arange(len(sizes) // 2)
            totals = np.add.reduceat(counts, sizes_to_offsets(sizes)[:-1])[::2]
            shard = BigramShard(words, totals, sizes, keys & (1 << id_bits) - 1, counts)
            sorted_fields = vars(shard.take(np.argsort(totals, kind="stable")))
            yield pa.record_batch(
                {name: [pack(values)] for name, values in sorted_fields.items()}
            )

        vocab_by_chunk = word_id_map.select(
            F.col("chunk").alias("key"), "code", "number"
        ).groupBy("key")
        partial_counts = (
            chunks.groupBy("chunk")
            .cogroup(vocab_by_chunk)
            .applyInArrow(count_chunk_bigrams, self._SCHEMA)
        )
        shards = checkpoint(
            partition_by_group(partial_counts, n_shards).applyInArrow(
                build_shard, BigramShard.SCHEMA
            )
        )
        self._shards = shards.coalesce(
            n_cores * math.ceil(n_shards / n_cores / _SHARDS_PER_TASK)
        )

    @contextmanager
    def mapped(
        self, func: Callable[[Iterator[BigramShard]], Iterable[dict]], schema: str
    ) -> Iterator[DataFrame]:
        """Map ``func`` over each partition's shards. It stays broadcast until the context exits."""
        broadcast_func = share(self._shards.sparkSession, func)

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in zip(*batch.columns))
            shards = (
                BigramShard(*(unpack(field.as_py()) for field in row)) for row in rows
            )
            yield from map(pa.record_batch, broadcast_func.value(shards))

        try:
            yield self._shards.mapInArrow(map_partition, schema)
        finally:
            broadcast_func.destroy()

    def summed(
        self, count: Callable[[BigramShard], np.ndarray], *shape: int
    ) -> np.ndarray:
        """Apply ``count`` to each shard and sum the resulting arrays of the given shape."""
        with self.mapped(
            partial(_sum_cell_counts, count, shape), "cell long, n double"
        ) as partial_sums:
            cells, sums = (
                column.to_numpy()
                for column in partial_sums.groupBy("cell").sum("n").toArrow()
            )
        return np.bincount(cells, sums, math.prod(shape)).astype(float).reshape(shape)


def _sum_cell_counts(
    count: Callable[[BigramShard], np.ndarray],
    shape: tuple[int, ...],
    shards: Iterator[BigramShard],
) -> Iterator[dict]:
    sums = np.zeros(shape)
    for shard in shards:
        sums += count(shard)
    yield {"cell": np.flatnonzero(sums), "n": sums[sums != 0]}


def _serialize_counts(
    shard_id: int, keys: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    deltas = pack(np.diff(keys, prepend=0))
    return pa.record_batch(
        {"group": np.int32([shard_id]), "gaps": [deltas], "counts": [pack(counts)]}
    )


def _deserialize_counts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for row in batch.to_pylist():
            deltas = unpack(row["gaps"]).astype(np.int64)
            yield row["group"], np.cumsum(deltas, out=deltas), unpack(row["counts"])


def _merge_counts(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*parts))
    order = np.argsort(keys, kind="stable")
    run_starts = np.flatnonzero(is_run_start(keys[order]))
    return keys[order[run_starts]], np.add.reduceat(
        counts[order], run_starts, dtype=np.int64
    )
