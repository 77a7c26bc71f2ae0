"""Monthly CO2 totals for one service, updated incrementally when files are republished.

A ledger table records each file's contribution to each pickup month. An incremental update reads
only the new files and the ledger, never the trips from other files.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.frames import collect_distinct_months
from cabcarbon.functions.clock import in_months, pickup_month
from cabcarbon.operators.facts import with_co2
from cabcarbon.operators.revisions import (
    matches_revisions,
    get_latest_revisions,
    get_pending_revisions,
)
from cabcarbon.period import DEFAULT_PERIOD, Period
from cabcarbon.plans.dataset import valid_trips
from cabcarbon.session import checkpoint
from cabcarbon.sources.warehouse import Warehouse

TOTALS_TABLE = "monthly_totals"
LEDGER_TABLE = "monthly_totals_by_file"

_FILE_KEY = ("source_month", "revision")
_PARTITION_COLUMN = "pickup_month"
_NUM_WRITE_TASKS = 8


class MonthlyTotals:
    """Maintains monthly totals from standardized rows with ``source_month`` and ``revision``."""

    def __init__(
        self,
        warehouse: Warehouse,
        factors_df: DataFrame,
        period: Period = DEFAULT_PERIOD,
    ) -> None:
        self._warehouse = warehouse
        self._factors = factors_df
        self._period = period

    def read(self) -> DataFrame:
        """Return ``n_trips`` and ``total_co2_kg`` for each pickup ``month`` with measured trips."""
        return self._warehouse.read(TOTALS_TABLE).selectExpr(
            f"CAST({_PARTITION_COLUMN} AS timestamp_ntz) AS month",
            "n_trips",
            "total_co2_kg",
        )

    def rebuild(self, df: DataFrame) -> None:
        """Rebuild the ledger and totals from ``df``, which must have one revision per month."""
        ledger_df = self._warehouse.replace_table(LEDGER_TABLE, self._contributions(df))
        self._warehouse.replace_table(
            TOTALS_TABLE, _aggregate_by_month(ledger_df), [_PARTITION_COLUMN]
        )

    def apply(self, reissues_df: DataFrame) -> list[date]:
        """Update the totals with newer file revisions and return the rewritten pickup months."""
        ledger_df = self._warehouse.read(LEDGER_TABLE)
        pending_revisions = get_pending_revisions(ledger_df, reissues_df)
        if not pending_revisions:
            return []
        new_df = checkpoint(
            self._contributions(reissues_df.where(matches_revisions(pending_revisions)))
        )
        current_df = ledger_df.where(matches_revisions(get_latest_revisions(ledger_df)))
        is_replaced = in_months("source_month", pending_revisions)

        affected_months = collect_distinct_months(
            current_df.where(is_replaced).unionByName(new_df), _PARTITION_COLUMN
        )
        updated_df = (
            current_df.where(~is_replaced)
            .unionByName(new_df)
            .where(in_months(_PARTITION_COLUMN, affected_months))
        )
        self._warehouse.replace_months(
            TOTALS_TABLE,
            _aggregate_by_month(updated_df),
            affected_months,
            _PARTITION_COLUMN,
        )
        # Append to the ledger last, as a single file, so an interrupted update is redone on retry.
        self._warehouse.append(LEDGER_TABLE, new_df.coalesce(1))
        return affected_months

    def _contributions(self, df: DataFrame) -> DataFrame:
        """Aggregate by file and pickup month, adding a null-month marker row for each file."""
        trips_df = valid_trips(df, self._period).where("trip_distance IS NOT NULL")
        totals_df = (
            with_co2(trips_df, self._factors)
            .groupBy(*_FILE_KEY, pickup_month())
            .agg(
                F.expr("count(*) AS n_trips"),
                F.expr("sum(trip_co2_kgs) AS total_co2_kg"),
            )
        )
        return totals_df.unionByName(
            df.select(*_FILE_KEY).distinct(), allowMissingColumns=True
        )


def _aggregate_by_month(contributions_df: DataFrame) -> DataFrame:
    """Sum contributions by month, repartitioning so the per-month files are written in parallel."""
    return (
        contributions_df.where(f"{_PARTITION_COLUMN} IS NOT NULL")
        .repartition(_NUM_WRITE_TASKS, _PARTITION_COLUMN)
        .groupBy(_PARTITION_COLUMN)
        .agg(
            F.expr("sum(n_trips) AS n_trips"),
            F.expr("sum(total_co2_kg) AS total_co2_kg"),
        )
    )
