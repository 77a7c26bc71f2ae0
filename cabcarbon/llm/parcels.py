"""Shuffle large numbers of small records between numbered groups as compressed batches.

A record of a few bytes takes several times its size as a Spark row, so all records sent from one
group to another are packed into a single row. With many groups, those batches would themselves be
tiny, so records are then routed over multiple hops, one digit of the destination id per hop.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from cabcarbon.llm.arrays import is_run_start
from cabcarbon.llm.tasks import partition_by_group, get_group_id

PACKED_BATCH_SCHEMA = "group int, parcel binary"


@dataclass(frozen=True)
class ShuffleChannel:
    """Routes records of ``schema`` to the group id in their ``to`` column (less than ``n_groups``)."""

    schema: pa.Schema
    n_groups: int
    max_fan_out: int

    @property
    def n_hops(self) -> int:
        return max(1, math.ceil(math.log(self.n_groups, self.max_fan_out)))

    def pack(self, source_group: int, records: pa.Table) -> pa.Table:
        """Pack the records from ``source_group`` into rows of :data:`PACKED_BATCH_SCHEMA`."""
        return self._pack(
            source_group, records.cast(self.schema).combine_chunks(), hop=1
        )

    def deliver(self, packed_batches: DataFrame) -> GroupedData:
        """Shuffle the packed batches and group them by their records' destination."""
        for hop in range(2, self.n_hops + 1):
            packed_batches = self._forward(packed_batches, hop)
        return partition_by_group(packed_batches, self.n_groups)

    def unpack(self, packed_batches: pa.Table) -> pa.Table:
        decompress = zstandard.ZstdDecompressor().decompress
        buffers = (
            decompress(payload) for payload in packed_batches["parcel"].to_pylist()
        )
        batches = [pa.ipc.read_record_batch(buffer, self.schema) for buffer in buffers]
        return pa.Table.from_batches(batches, self.schema).combine_chunks()

    def _forward(self, packed_batches: DataFrame, hop: int) -> DataFrame:
        def repack(incoming: pa.Table) -> pa.Table:
            return self._pack(get_group_id(incoming), self.unpack(incoming), hop)

        return partition_by_group(packed_batches, self.n_groups).applyInArrow(
            repack, PACKED_BATCH_SCHEMA
        )

    def _pack(self, source_group: int, records: pa.Table, hop: int) -> pa.Table:
        modulus = (int(self.n_groups ** (1 / self.n_hops)) + 1) ** hop
        next_groups = (
            source_group
            - source_group % modulus
            + records["to"].to_numpy().astype(np.int64) % modulus
        )
        order = np.argsort(next_groups, kind="stable")
        records, next_groups = records.take(order), next_groups[order]
        run_starts = np.flatnonzero(is_run_start(next_groups))
        compress = zstandard.ZstdCompressor(level=1).compress
        payloads = [
            compress(batch.slice(start, end - start).serialize())
            for batch in records.to_batches()
            for start, end in pairwise([*run_starts.tolist(), len(next_groups)])
        ]
        groups = next_groups[run_starts].astype(np.int32)
        return pa.table({"group": groups, "parcel": pa.array(payloads, pa.binary())})
