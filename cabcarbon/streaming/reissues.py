"""Keep a raw table up to date with reissued files, which may arrive out of order."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabcarbon.operators.revisions import (
    with_initial_revision,
    matches_revisions,
    get_latest_revisions,
)
from cabcarbon.schema import REVISION, SOURCE_MONTH, YELLOW, Service
from cabcarbon.sources.warehouse import Warehouse
from cabcarbon.streaming.sinks import AppendedTable, start_stream


class RevisedRawTable:
    """Raw trips for one service, partitioned by month and revision.

    This lets us look up each month's revision in the catalog without a scan, append a file that
    spans batches without rewriting it, and remove a superseded file by clearing its partitions.
    """

    def __init__(self, warehouse: Warehouse, service: Service = YELLOW) -> None:
        self._warehouse = warehouse
        self._pickup = service.pickup
        self._table = AppendedTable(
            warehouse,
            f"live_{service.raw_table}",
            service.schema(SOURCE_MONTH, REVISION),
            [SOURCE_MONTH.name, REVISION.name],
        )

    def read(self) -> DataFrame:
        return self._warehouse.read(self._table.name)

    def summary(self) -> DataFrame:
        """Return the row count and the first and last pickup time for each month and revision."""
        return (
            self.read()
            .groupBy("source_month", "revision")
            .agg(
                F.count("*").alias("n_rows"),
                F.min(self._pickup).alias("first_pickup_ts"),
                F.max(self._pickup).alias("last_pickup_ts"),
            )
        )

    def store_first_delivery(self, df: DataFrame) -> None:
        """Load the original files as revision 0, skipping months that have a newer revision."""
        self.apply(with_initial_revision(df), 0, writer="first_delivery")

    def follow(
        self, reissues_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that applies each micro-batch of reissued rows."""
        return start_stream(
            reissues_df, self._warehouse, self._table.name, self.apply, interval
        )

    def apply(self, batch_df: DataFrame, batch_id: int, writer: str = "stream") -> None:
        """Apply a batch to the table, comparing each month's revision with the stored one.

        A higher revision replaces the month, an equal one is appended and a lower one is ignored.
        """
        existing_partitions = [
            (
                date.fromisoformat(partition["source_month"]),
                int(partition["revision"]),
                partition,
            )
            for partition in self._warehouse.partitions(self._table.name)
        ]
        accepted = get_latest_revisions(batch_df)
        for month, revision, _ in existing_partitions:
            if month in accepted and revision > accepted[month]:
                del accepted[month]
        latest_df = batch_df.where(matches_revisions(accepted)).hint(
            "rebalance", SOURCE_MONTH.name
        )
        self._table.append(latest_df, batch_id, writer)
        for month, revision, partition in existing_partitions:
            if month in accepted and revision < accepted[month]:
                self._warehouse.clear_partition(self._table.name, partition)
