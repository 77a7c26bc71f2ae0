"""Helpers for running this package's NumPy code in Spark tasks on size-limited batches of text."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from cabcarbon.llm.arrays import to_utf8_buffers
from cabcarbon.session import share

SLICE_BYTES = 1 << 20
SLICE_ROWS = 1024

_MAX_TASKS = 20_000


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices within the byte and row limits. An oversized text gets its own slice."""
    _, offsets = to_utf8_buffers(texts)
    start = 0
    while start < len(texts):
        max_end = (
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1
        )
        end = min(max(max_end, start + 1), start + SLICE_ROWS)
        yield slice(start, end)
        start = end


def map_text(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to slices of :func:`sanitize_text` output, returning a ``return_type`` column.

    ``func`` is broadcast along with any model bound to it, so each worker deserializes it once.
    """
    broadcast_func = share(SparkSession.active(), func)

    @F.arrow_udf(return_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                broadcast_func.value(texts[row_slice])
                for row_slice in iter_batch_slices(texts)
            )

    return map_batches(sanitize_text(text))


def partition_by_group(df: DataFrame, n_groups: int) -> GroupedData:
    """Group rows by ``group`` id, assigning groups to partitions round-robin to balance tasks."""
    max_partitions = max(
        _MAX_TASKS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.repartitionById(min(n_groups, max_partitions), "group").groupBy("group")


def partition_by_hash(df: DataFrame, n_groups: int, *keys: Column | str) -> GroupedData:
    """Hash-partition rows by ``keys`` into ``n_groups`` groups, adding a ``group`` id column."""
    group_id = F.pmod(F.xxhash64(F.lit("group"), *keys), F.lit(n_groups)).cast("int")
    return partition_by_group(df.withColumn("group", group_id), n_groups)


def get_group_id(table: pa.Table) -> int:
    return table["group"][0].as_py()
