"""Exactly-once sinks that write micro-batches to warehouse tables.

After a restart, Spark replays the unfinished batch with the same rows and batch id. Every sink
here is idempotent, so replays do not change the resulting table.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cabcarbon.frames import collect_distinct_months
from cabcarbon.functions.clock import in_months
from cabcarbon.sources.warehouse import Warehouse


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that is checkpointed in the warehouse, alongside its tables.

    The query polls for new files every ``trigger_interval``, such as ``"5 minutes"``. Without an
    interval, it processes the available files and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(write_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )


@contextmanager
def state_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Set the number of state store partitions for streams started in this context.

    Spark takes the number from the session's shuffle partitions when a stream first starts.
    """
    config_key = "spark.sql.shuffle.partitions"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, count)
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)


class AppendedTable:
    """An append-only table written in whole batches. The warehouse skips replayed batches."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> None:
        self._warehouse = warehouse
        self.name = name
        warehouse.ensure_table(name, schema, partition_by)

    def append(
        self, batch_df: DataFrame, batch_id: int, writer_id: str = "stream"
    ) -> None:
        self._warehouse.append_once(self.name, batch_df, writer_id, batch_id)


class MergedSummaryTable:
    """A summary table updated by applying ``merge_fn`` to the existing rows and each new batch.

    The result is written to a staging table before it is copied to the target. A replayed batch
    reuses the staged result, so its rows are not merged twice. If ``month_column`` is set, only
    the month partitions that a batch affects are read and overwritten.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        merge_fn: Callable[[DataFrame], DataFrame],
        month_column: str | None = None,
    ) -> None:
        self._warehouse = warehouse
        self.name = name
        self._merge = merge_fn
        self._month_column = month_column
        warehouse.ensure_table(name, schema, [month_column] if month_column else [])

    def fold_in(self, batch_df: DataFrame, batch_id: int) -> None:
        warehouse = self._warehouse
        staging_table = f"{self.name}_pending"
        month_column = self._month_column
        if warehouse.note(staging_table) != batch_id:
            existing_df = warehouse.read(self.name)
            if month_column:
                existing_df = existing_df.where(
                    in_months(
                        month_column, collect_distinct_months(batch_df, month_column)
                    )
                )
            warehouse.replace_table(
                staging_table,
                self._merge(existing_df.select(*batch_df.columns).union(batch_df)),
            )
            warehouse.save_note(staging_table, batch_id)
        merged_df = warehouse.read(staging_table)
        if month_column:
            warehouse.replace_partitions(
                self.name, merged_df.hint("rebalance", month_column)
            )
        else:
            warehouse.replace_table(self.name, merged_df)
