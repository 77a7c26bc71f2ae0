"""Exact substring deduplication across documents, using suffix arrays.

A *window* is a substring of ``min_bytes`` bytes within a document. Identical windows are adjacent
in a suffix array, so Spark only has to shuffle them to the same task. Each window has an *anchor*
(a minimizer): the minimum hash over its substrings of about half its length. Identical windows
have the same anchor, and consecutive windows usually do too, so they are shuffled as one *span*.

Documents are hash-partitioned into blocks of bounded size, and anchors into as many shards. Then:

1. Each block counts its anchors. An anchor that occurs only once in the corpus cannot belong to a
   duplicate, so its span is not shuffled.
2. Each block deduplicates the remaining spans and sends them to their anchor's shard. Spans with a
   hot anchor are partitioned by window hash instead, so boilerplate cannot skew a shard.
3. Each shard sorts the suffixes of its spans and reports the windows that also occur in an earlier
   document. Hashes are only used for partitioning; this step compares bytes.
4. Each block removes the reported windows.
"""

import math
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.llm import arrays
from cabcarbon.llm.arrays import (
    GOLDEN_RATIO_64,
    expand_runs,
    read_at_byte_offsets,
    is_run_start,
)
from cabcarbon.llm.parcels import PACKED_BATCH_SCHEMA, ShuffleChannel
from cabcarbon.llm.suffix_array import sort_suffixes
from cabcarbon.llm.tasks import get_group_id, partition_by_hash
from cabcarbon.session import ship_package

_BATCH_SIZE = 1 << 15
_MAX_SPAN_WINDOWS = 64
_MAX_DOC_ID = np.iinfo(np.int64).max
_REMOVED = -1

_ANCHOR_COUNT_SCHEMA = pa.schema(
    {"to": "int32", "block": "int32", "anchor": "uint32", "n": "uint16"}
)
_REPEATED_ANCHOR_SCHEMA = pa.schema(
    {"to": "int32", "key": "int64", "is_common": "bool"}
)
# ``like`` is _REMOVED, or the start of identical windows in the same document whose decision
# these windows inherit.
_DECISION_SCHEMA = pa.schema(
    {"to": "int32", "start": "int32", "n_windows": "uint8", "like": "int32"}
)
_SPAN_SCHEMA = pa.schema(
    [*_DECISION_SCHEMA, ("block", "int32"), ("doc_id", "int64"), ("text", "binary")]
)


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = 4 << 20,
    common_from: int = 30_000,
    max_fan_out: int = 4096,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` bytes that also occur under a smaller ``doc_id``.

    Texts are compared as UTF-8 bytes, with null treated as empty. Matches are computed on the
    original input and never cross document boundaries. Rows with the same id are not deduplicated
    against each other, and null ids sort last. Only ``doc_id`` and ``text`` are read. The last
    three parameters tune performance and never affect the result.

    Args:
        block_bytes: approximate amount of text a task holds in memory, or up to four times that
            if it saves a shuffle stage. A longer text is never split.
        common_from: the span count at which an anchor is treated as a hot key and its windows are
            partitioned individually.
        max_fan_out: the maximum number of groups one group sends to; above this, a shuffle uses
            additional stages.

    Returns:
        One row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (``start`` and
        ``end`` of each maximal removed range) and ``kept``, the remaining bytes. Removal may split
        a multi-byte character.
    """
    spark = docs.sparkSession
    ship_package(spark)
    text = F.coalesce("text", F.lit("")).cast("binary")
    texts_df = docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    (n_bytes,) = texts_df.agg(F.sum(F.length("text") + min_bytes)).first()
    n_blocks = max(
        math.ceil((n_bytes or 0) / block_bytes), spark.sparkContext.defaultParallelism
    )
    if n_blocks <= 4 * max_fan_out:
        n_blocks = min(n_blocks, max_fan_out)
    job = _SubstringDedupJob(min_bytes, n_blocks, common_from, max_fan_out)

    # All three stages that read the blocks reuse a single shuffle of the text.
    blocks = partition_by_hash(texts_df, n_blocks, "doc_id", "text")
    counts_df = blocks.applyInArrow(
        lambda rows: job.count_anchors(rows), PACKED_BATCH_SCHEMA
    )
    repeated_df = job.counts.deliver(counts_df).applyInArrow(
        lambda rows: job.sift(rows), PACKED_BATCH_SCHEMA
    )
    spans_df = blocks.cogroup(job.repeated.deliver(repeated_df)).applyInArrow(
        lambda rows, batches: job.send_stretches(rows, batches), PACKED_BATCH_SCHEMA
    )
    decisions_df = job.stretches.deliver(spans_df).applyInArrow(
        lambda rows: job.compare(rows), PACKED_BATCH_SCHEMA
    )
    return blocks.cogroup(job.rulings.deliver(decisions_df)).applyInArrow(
        lambda rows, batches: job.cut(rows, batches),
        "doc_id long, n_bytes long, n_removed long,"
        " spans array<struct<start: long, end: long>>, kept binary",
    )


class _WindowSpans(NamedTuple):
    """Runs of consecutive windows in a block. Each key is ``shard_id << 32 | 32-bit hash``."""

    start: np.ndarray
    n_windows: np.ndarray
    key: np.ndarray

    def where(self, mask: np.ndarray) -> Self:
        return type(self)(*(column[mask] for column in self))

    def in_pieces(self, max_windows: int) -> Self:
        span_idx, chunk_idx = expand_runs(-(-self.n_windows // max_windows))
        n_windows = np.minimum(
            self.n_windows[span_idx] - max_windows * chunk_idx, max_windows
        )
        return type(self)(
            self.start[span_idx] + max_windows * chunk_idx,
            n_windows,
            self.key[span_idx],
        )


class _TextBlock:
    """A group's texts, concatenated in ``doc_id`` order regardless of input row order."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = get_group_id(rows)
        self.doc_ids = rows["doc_id"]
        self.data, self.offsets = arrays.to_utf8_buffers(rows["text"].combine_chunks())

    def id_at(self, positions: np.ndarray) -> np.ndarray:
        doc_idx = np.searchsorted(self.offsets, positions, "right") - 1
        return self.doc_ids.fill_null(_MAX_DOC_ID).to_numpy()[doc_idx]


class _SubstringDedupJob:
    """The per-block and per-shard functions for each deduplication stage."""

    def __init__(
        self, window_bytes: int, n_groups: int, common_from: int, max_fan_out: int
    ) -> None:
        self._width = window_bytes
        self._n_groups = n_groups
        self._common_from = common_from
        self.counts, self.repeated, self.stretches, self.rulings = (
            ShuffleChannel(schema, n_groups, max_fan_out)
            for schema in (
                _ANCHOR_COUNT_SCHEMA,
                _REPEATED_ANCHOR_SCHEMA,
                _SPAN_SCHEMA,
                _DECISION_SCHEMA,
            )
        )

    def count_anchors(self, rows: pa.Table) -> pa.Table:
        block = _TextBlock(rows)
        keys, counts = arrays.count_values(self._stretches_of(block).key)
        anchor_counts = {
            "to": keys >> 32,
            "block": np.full(len(keys), block.number),
            "anchor": keys & 0xFFFFFFFF,
            "n": counts.clip(max=0xFFFF),
        }
        return self.counts.pack(block.number, pa.table(anchor_counts))

    def sift(self, batches: pa.Table) -> pa.Table:
        """Find this shard's repeated anchors and send them to the blocks that contain them."""
        shard_id = get_group_id(batches)
        anchor_counts = self.counts.unpack(batches)
        anchors = anchor_counts["anchor"].to_numpy().astype(np.int64)
        codes, _ = pd.factorize(anchors)
        totals = np.bincount(codes, anchor_counts["n"].to_numpy())[codes]
        is_repeated = totals > 1
        repeated_anchors = {
            "to": anchor_counts["block"].to_numpy()[is_repeated],
            "key": shard_id << 32 | anchors[is_repeated],
            "is_common": totals[is_repeated] >= self._common_from,
        }
        return self.repeated.pack(shard_id, pa.table(repeated_anchors))

    def send_stretches(self, rows: pa.Table, batches: pa.Table) -> pa.Table:
        """Emit candidate spans for the shards, plus decisions for duplicates within the block."""
        block = _TextBlock(rows)
        repeated_anchors = self.repeated.unpack(batches)
        spans = self._stretches_of(block)
        match_idx = pd.Index(repeated_anchors["key"].to_numpy()).get_indexer(spans.key)
        spans, span_decisions = self._without_copies(block, spans.where(match_idx >= 0))

        is_hot_key = np.isin(
            spans.key, repeated_anchors["key"].filter(repeated_anchors["is_common"])
        )
        windows = spans.where(is_hot_key).in_pieces(1)
        windows, window_decisions = self._without_copies(block, windows)
        hashes = arrays.hash_ranges(
            block.data, windows.start, windows.n_windows * self._width
        )
        records = [
            self._records(block, spans.where(~is_hot_key)),
            self._records(block, windows._replace(key=self._keys(hashes))),
            span_decisions,
            window_decisions,
        ]
        return self.stretches.pack(block.number, pa.concat_tables(records))

    def compare(self, batches: pa.Table) -> pa.Table:
        """Compute a shard's removal decisions. Block-local decisions (empty text) pass through."""
        records = self.stretches.unpack(batches)
        is_decision = pc.equal(records["text"], b"")
        block_decisions = records.filter(is_decision)
        spans = records.filter(pc.invert(is_decision))
        span_idx, first_window, n_windows = _find_duplicate_windows(spans, self._width)
        shard_decisions = {
            "to": spans["block"].to_numpy()[span_idx],
            "start": spans["start"].to_numpy()[span_idx] + first_window,
            "n_windows": n_windows,
            "like": np.full(len(span_idx), _REMOVED),
        }
        decisions = {
            name: np.append(values, block_decisions[name])
            for name, values in shard_decisions.items()
        }
        return self.rulings.pack(get_group_id(batches), pa.table(decisions))

    def cut(self, rows: pa.Table, batches: pa.Table) -> pa.Table:
        block = _TextBlock(rows)
        starts, ends = _runs(
            _build_removal_mask(self.rulings.unpack(batches), len(block.data))
        )
        is_removed = _build_coverage_mask(
            starts, ends + self._width - 1, len(block.data)
        )
        starts, ends = _runs(is_removed, breaks=block.offsets)
        span_offsets = np.searchsorted(starts, block.offsets)
        cumulative_removed = arrays.sizes_to_offsets(ends - starts)[span_offsets]
        doc_starts = np.repeat(block.offsets[:-1], np.diff(span_offsets))
        spans = arrays.struct_array(start=starts - doc_starts, end=ends - doc_starts)
        deduped_texts = arrays.binary_array(
            block.data[~is_removed], block.offsets - cumulative_removed
        )
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "n_bytes": np.diff(block.offsets),
                "n_removed": np.diff(cumulative_removed),
                "spans": arrays.list_array(span_offsets, spans),
                "kept": deduped_texts,
            }
        )

    def _stretches_of(self, block: _TextBlock) -> _WindowSpans:
        starts = block.offsets[:-1]
        ends = block.offsets[1:] - self._width + 1
        is_window_start = _build_coverage_mask(
            starts, np.maximum(starts, ends), len(block.data)
        )
        is_doc_start = np.zeros(len(block.data) + 1, bool)
        is_doc_start[starts] = True
        parts = [_WindowSpans(*np.zeros((3, 0), np.int64))]
        for offset in range(0, len(block.data) - self._width + 1, _BATCH_SIZE):
            anchors = _compute_anchors(
                block.data[offset : offset + _BATCH_SIZE + self._width - 1], self._width
            )
            batch_slice = slice(offset, offset + len(anchors))
            boundaries = np.flatnonzero(
                is_run_start(anchors) | is_doc_start[batch_slice]
            )
            starts, ends = _runs(is_window_start[batch_slice], breaks=boundaries)
            keys = self._keys(arrays.mix64(anchors[starts]))
            parts.append(_WindowSpans(offset + starts, ends - starts, keys))
        return _WindowSpans(*map(np.concatenate, zip(*parts))).in_pieces(
            _MAX_SPAN_WINDOWS
        )

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % (self._n_groups << 32)).view(np.int64)

    def _texts(self, block: _TextBlock, spans: _WindowSpans) -> pa.Array:
        return arrays.extract_substrings(
            block.data, spans.start, spans.n_windows + self._width - 1
        )

    def _without_copies(
        self, block: _TextBlock, spans: _WindowSpans
    ) -> tuple[_WindowSpans, pa.Table]:
        """Deduplicate spans, returning the first occurrences and decisions for the duplicates."""
        codes = self._texts(block, spans).dictionary_encode().indices.to_numpy()
        is_first = is_run_start(np.maximum.accumulate(codes))
        distinct_spans = spans.where(is_first)
        duplicates = spans.where(~is_first)
        decisions = distinct_spans.start[codes[~is_first]]
        decisions[block.id_at(decisions) < block.id_at(duplicates.start)] = _REMOVED
        return distinct_spans, self._records(block, duplicates, decisions)

    def _records(
        self,
        block: _TextBlock,
        spans: _WindowSpans,
        decisions: np.ndarray | None = None,
    ) -> pa.Table:
        """Build span records routed by key or, given ``decisions``, records routed by block id."""
        block_ids = np.full(len(spans.start), block.number)
        is_undecided = decisions is None
        columns = {
            "to": spans.key >> 32 if is_undecided else block_ids,
            "start": spans.start,
            "n_windows": spans.n_windows,
            "like": np.zeros_like(block_ids) if is_undecided else decisions,
            "block": block_ids,
            "doc_id": block.id_at(spans.start),
            "text": (
                self._texts(block, spans)
                if is_undecided
                else pa.repeat(b"", len(block_ids))
            ),
        }
        return pa.table(columns, _SPAN_SCHEMA)


def _compute_anchors(data: np.ndarray, window_bytes: int) -> np.ndarray:
    """Return the anchor (minimizer hash) of every window of ``window_bytes`` bytes in ``data``."""
    ngram_bytes = max(1, window_bytes // 2 - 1)
    chunks = read_at_byte_offsets(data, "<u8").copy()
    hashes = np.zeros(len(data) - ngram_bytes + 1, np.uint64)
    for offset in range(0, ngram_bytes, 8):
        hashes ^= chunks[offset : offset + len(hashes)] << 8 * max(
            0, offset + 8 - ngram_bytes
        )
        hashes *= GOLDEN_RATIO_64
        hashes ^= hashes >> 32
    n_covered = 1
    ngrams_per_window = window_bytes - ngram_bytes + 1
    while n_covered < ngrams_per_window:
        step = min(n_covered, ngrams_per_window - n_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered += step
    return hashes


def _find_duplicate_windows(
    spans: pa.Table, window_bytes: int
) -> tuple[np.ndarray, ...]:
    """Find runs of windows that also occur under a smaller ``doc_id``.

    Returns the span index, first window offset and window count of each run.
    """
    doc_ids = spans["doc_id"].to_numpy()
    encoded = spans["text"].combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy()
    text, offsets = arrays.to_utf8_buffers(encoded.dictionary)
    span_min_ids = np.full(len(offsets) - 1, _MAX_DOC_ID)
    np.minimum.at(span_min_ids, codes, doc_ids)

    # Minimum doc_id for the window at each position: first per distinct span, then over all spans.
    window_min_ids = np.repeat(span_min_ids, np.diff(offsets))
    windows = read_at_byte_offsets(text, f"S{window_bytes}")
    positions = np.flatnonzero(
        _build_coverage_mask(offsets[:-1], offsets[1:] - window_bytes + 1, len(text))
    )
    for suffixes in sort_suffixes(text, positions, together=window_bytes):
        group_starts = np.flatnonzero(is_run_start(windows[suffixes]))
        group_min_ids = np.minimum.reduceat(window_min_ids[suffixes], group_starts)
        window_min_ids[suffixes] = np.repeat(
            group_min_ids, np.diff(group_starts, append=len(suffixes))
        )

    sizes = spans["n_windows"].to_numpy()
    span_idx, window_idx = expand_runs(sizes)
    is_duplicate = (
        window_min_ids[offsets[codes][span_idx] + window_idx] < doc_ids[span_idx]
    )
    starts, ends = _runs(is_duplicate, breaks=arrays.sizes_to_offsets(sizes))
    return span_idx[starts], window_idx[starts], ends - starts


def _build_removal_mask(decisions: pa.Table, n_positions: int) -> np.ndarray:
    start, n_windows, ref_start = (
        decisions[name].to_numpy() for name in ("start", "n_windows", "like")
    )
    is_direct = ref_start == _REMOVED
    is_removed = _build_coverage_mask(
        start[is_direct], (start + n_windows)[is_direct], n_positions
    )
    inherited_idx = np.flatnonzero(~is_direct)
    # Run two passes: a span may inherit from one whose individual windows inherit from others.
    for batch in 2 * np.array_split(
        inherited_idx, len(inherited_idx) // _BATCH_SIZE + 1
    ):
        span_idx, window_idx = expand_runs(n_windows[batch])
        is_removed[start[batch][span_idx] + window_idx] = is_removed[
            ref_start[batch][span_idx] + window_idx
        ]
    return is_removed


def _build_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside the ranges, which may overlap."""
    starts, ends = np.sort(starts), np.sort(ends)
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    lengths = np.diff(np.column_stack([starts, ends]).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def _runs(
    mask: np.ndarray, breaks: np.ndarray | slice = slice(0)
) -> tuple[np.ndarray, ...]:
    """Return the starts and ends of the runs of true values in ``mask``, split at ``breaks``."""
    is_boundary = np.append(is_run_start(mask), True)
    is_boundary[breaks] = True
    return (
        np.flatnonzero(is_boundary[:-1] & mask),
        np.flatnonzero(is_boundary[1:] & mask) + 1,
    )
