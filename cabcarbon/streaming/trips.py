"""Streaming jobs that enrich, deduplicate or validate trips.

Each job consumes :func:`cabcarbon.streaming.sources.trip_stream`. None sets a watermark,
because late-arriving trips must never be dropped.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabcarbon.frames import collect_distinct_months
from cabcarbon.functions.clock import in_months, pickup_month
from cabcarbon.operators.cleaning import build_cleaning_rules, first_violated_rule
from cabcarbon.operators.duplicates import (
    DEDUP_KEYS,
    fingerprint_columns,
    find_new_trips,
)
from cabcarbon.operators.facts import enrich_trips
from cabcarbon.period import DEFAULT_PERIOD, Period
from cabcarbon.plans.dataset import valid_trips
from cabcarbon.prefilter import KeyFilter
from cabcarbon.session import run_concurrently
from cabcarbon.sources.warehouse import Warehouse
from cabcarbon.streaming.sinks import AppendedTable, MergedSummaryTable, start_stream

ENRICHED_TABLE = "live_enriched_trips"
DISTINCT_TABLE = "live_distinct_trips"
CLEAN_TABLE = "live_clean_trips"
QUARANTINE_TABLE = "live_quarantined_trips"
OUTCOMES_TABLE = "live_rule_outcomes"

KEPT_OUTCOME = "kept"


def start_enrichment(
    rows: DataFrame,
    factors: DataFrame,
    warehouse: Warehouse,
    period: Period = DEFAULT_PERIOD,
    every: str | None = None,
) -> StreamingQuery:
    """Clean and enrich incoming rows, and append them to the enriched table exactly once."""
    enriched_df = enrich_trips(valid_trips(rows, period), factors, period)
    table = AppendedTable(warehouse, ENRICHED_TABLE, enriched_df.schema)
    return start_stream(enriched_df, warehouse, table.name, table.append, every)


def start_deduplication(
    rows: DataFrame,
    warehouse: Warehouse,
    period: Period = DEFAULT_PERIOD,
    every: str | None = None,
) -> StreamingQuery:
    """Append the first occurrence of each valid trip, dropping duplicates however late they are.

    Batches are deduplicated against the target table, as a state store would grow without bound.
    Each trip is stored with its fingerprint, and only the fingerprint and pickup are read back.
    """
    trips_df = valid_trips(rows, period).select(
        *DEDUP_KEYS, *fingerprint_columns(), pickup_month()
    )
    table = AppendedTable(warehouse, DISTINCT_TABLE, trips_df.schema, ["pickup_month"])

    def append_new_trips(batch_df: DataFrame, batch_id: int) -> None:
        existing_months = {
            partition["pickup_month"] for partition in warehouse.partitions(table.name)
        }
        candidates_df = _find_duplicate_candidates(
            warehouse.read(table.name), existing_months, batch_df
        )
        table.append(
            find_new_trips(batch_df, candidates_df).hint("rebalance", "pickup_month"),
            batch_id,
        )

    return start_stream(trips_df, warehouse, table.name, append_new_trips, every)


def _find_duplicate_candidates(
    existing_df: DataFrame, existing_months: set[str], batch_df: DataFrame
) -> DataFrame:
    """Return the existing trips that may have a duplicate in the batch.

    Duplicates share a pickup timestamp, so only overlapping months are read. A bitmap filter on
    the batch's pickup timestamps in those months prunes most existing trips before the shuffle.
    """
    shared_months = [
        month
        for month in collect_distinct_months(batch_df, "pickup_month")
        if str(month) in existing_months
    ]
    existing_df, late_df = (
        df.where(in_months("pickup_month", shared_months))
        for df in (existing_df, batch_df)
    )
    if not shared_months:
        return existing_df
    return KeyFilter(late_df.select("pickup_ts")).possible(
        existing_df, F.col("pickup_ts")
    )


def start_rule_monitor(
    rows: DataFrame,
    warehouse: Warehouse,
    period: Period = DEFAULT_PERIOD,
    every: str | None = None,
) -> StreamingQuery:
    """Route incoming rows to the clean or quarantine table, and count outcomes per source file.

    A row's outcome is the first rule that it violates, or ``kept``.
    """
    checked_df = rows.withColumn(
        "first_rule", first_violated_rule(build_cleaning_rules(period=period))
    )
    clean_table = AppendedTable(warehouse, CLEAN_TABLE, rows.schema)
    quarantine_table = AppendedTable(warehouse, QUARANTINE_TABLE, checked_df.schema)
    outcomes_schema = _aggregate_outcome_shares(_count_outcomes(checked_df)).schema
    outcomes_table = MergedSummaryTable(
        warehouse, OUTCOMES_TABLE, outcomes_schema, _aggregate_outcome_shares
    )

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        dfs_by_writer = {
            clean_table.append: batch_df.where("first_rule IS NULL"),
            quarantine_table.append: batch_df.where("first_rule IS NOT NULL"),
            outcomes_table.fold_in: _count_outcomes(batch_df),
        }
        run_concurrently(
            warehouse.spark,
            lambda write: write(dfs_by_writer[write], batch_id),
            list(dfs_by_writer),
        )

    return start_stream(checked_df, warehouse, outcomes_table.name, route_batch, every)


def _count_outcomes(checked_df: DataFrame) -> DataFrame:
    outcome = F.coalesce("first_rule", F.lit(KEPT_OUTCOME)).alias("outcome")
    return checked_df.groupBy("taxi_type", "source_month", outcome).agg(
        F.expr("count(*) AS n_rows")
    )


def _aggregate_outcome_shares(counts: DataFrame) -> DataFrame:
    file_row_count = F.sum("n_rows").over(
        Window.partitionBy("taxi_type", "source_month")
    )
    return (
        counts.groupBy("taxi_type", "source_month", "outcome")
        .agg(F.expr("sum(n_rows) AS n_rows"))
        .withColumn("share", F.col("n_rows") / file_row_count)
    )
