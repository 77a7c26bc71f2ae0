"""Merging the small files that appends leave in a stored table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.frames import broadcast_if_small
from cabcarbon.plans.clean import ReconciliationError
from cabcarbon.session import checkpoint_and_count
from cabcarbon.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ROWS_PER_FILE = 1_000_000


def partition_sizes(warehouse: Warehouse, table: str) -> DataFrame:
    """``n_rows`` of each partition, and ``n_files`` that hold them. No data column is read."""
    keys = warehouse.partition_columns(table)
    files = warehouse.read(table).groupBy(*keys, "_metadata.file_path").count()
    return files.groupBy(*keys).agg(
        F.expr("sum(count) AS n_rows"), F.expr("count(*) AS n_files")
    )


def compact_table(
    warehouse: Warehouse, table: str, rows_per_file: int = ROWS_PER_FILE
) -> int:
    """Rewrite the partitions that have more files than their rows need; return how many.

    Rows are dealt to their new files by their place in the old ones, so a large partition spreads
    over many tasks even if its rows are all alike. The new files replace the old only after their
    rows have been counted, and a failure leaves every row readable once.
    """
    keys = warehouse.partition_columns(table)
    partition = F.struct(F.lit(table).alias("table"), *keys).alias("_partition")
    needed = partition_sizes(warehouse, table).withColumn(
        "_n_new_files", F.ceil(F.col("n_rows") / rows_per_file)
    )
    fragmented, n_fragmented = checkpoint_and_count(
        needed.where("n_files > _n_new_files").select(
            partition, "_n_new_files", "n_rows"
        )
    )
    if not n_fragmented:
        return 0

    def check(rewritten: DataFrame) -> None:
        counts = rewritten.groupBy(partition).count()
        expected = fragmented.drop("_n_new_files")
        if not counts.exceptAll(expected).union(expected.exceptAll(counts)).isEmpty():
            raise ReconciliationError(
                f"Compacting {table} changed the size of a partition"
            )

    rows = warehouse.read(table)
    # Plain lists of values keep the scan away from the files of most other partitions.
    for key in keys:
        values = fragmented.select(f"_partition.{key}").distinct().collect()
        rows = rows.where(
            F.col(key).isin([value for (value,) in values]) | F.col(key).isNull()
        )
    place = F.xxhash64("_metadata.file_name", "_metadata.row_index").alias("_place")
    dealt = (
        rows.select("*", partition, place)
        .join(broadcast_if_small(fragmented.drop("n_rows"), n_fragmented), "_partition")
        .repartition(*keys, F.pmod("_place", "_n_new_files"))
    )
    warehouse.swap_partitions(table, dealt, check, max_rows_per_file=2 * rows_per_file)
    log.info("%s: compacted %d partitions", table, n_fragmented)
    return n_fragmented
