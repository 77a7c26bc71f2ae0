"""Queries that conform raw rows to the trip schema and apply reissued files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.frames import union_all
from cabcarbon.operators import conform, revisions
from cabcarbon.operators.conform import standardize
from cabcarbon.operators.revisions import with_initial_revision
from cabcarbon.plans import reissues
from cabcarbon.plans.dataset import TripDataset
from cabcarbon.plans.monthly_totals import MonthlyTotals
from cabcarbon.queries.shared_sql import (
    TRIP_COLUMN_LIST,
    TRIP_LAYERS_SQL,
    YELLOW_COLUMN_LIST,
)
from cabcarbon.schema import GREEN, REVISION, SOURCE_MONTH, YELLOW
from cabcarbon.sources.tables import read_table_with_inferred_schema
from cabcarbon.sources.warehouse import Warehouse


def _read_yellow_revisions(dataset: TripDataset) -> tuple[DataFrame, DataFrame]:
    """Return the standardized initial load and reissues, with source month and revision."""
    return (
        standardize(
            with_initial_revision(dataset.raw(YELLOW)), YELLOW, SOURCE_MONTH, REVISION
        ),
        standardize(dataset.reissues(), YELLOW, SOURCE_MONTH, REVISION),
    )


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform reissued rows with drifted column order and types to the 19-column yellow schema."""
    raw_reissues = read_table_with_inferred_schema(spark, data_dir, "yellow_reissues")
    return conform.conform_schema(raw_reissues, YELLOW.schema())


CONFORM_SCHEMA_SQL = f"{TRIP_LAYERS_SQL} SELECT {YELLOW_COLUMN_LIST} FROM reissued"


def conform_drifted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the yellow, green and reissued rows to the standard trip schema and union them."""
    sources = [
        (
            YELLOW,
            with_initial_revision(
                read_table_with_inferred_schema(spark, data_dir, "yellow_trips")
            ),
        ),
        (
            GREEN,
            with_initial_revision(
                read_table_with_inferred_schema(spark, data_dir, "green_trips")
            ),
        ),
        (YELLOW, read_table_with_inferred_schema(spark, data_dir, "yellow_reissues")),
    ]
    return union_all(
        standardize(df, service, SOURCE_MONTH, REVISION) for service, df in sources
    )


CONFORM_DRIFTED_FILES_SQL = f"""{TRIP_LAYERS_SQL}
SELECT taxi_type, source_month, 0 AS revision, {TRIP_COLUMN_LIST} FROM delivered
UNION ALL SELECT taxi_type, source_month, revision, {TRIP_COLUMN_LIST} FROM reissued
"""


def replace_reissued_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each reissued month with its latest revision and return the raw yellow table."""
    dataset = TripDataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    reissues.store_first_delivery(warehouse, dataset.raw(YELLOW))
    reissues.replace_reissued_months(warehouse, dataset.reissues())
    return reissues.read_raw_with_revisions(warehouse)


REPLACE_REISSUED_MONTHS_SQL = f"""{TRIP_LAYERS_SQL}
SELECT {YELLOW_COLUMN_LIST}, source_month, revision FROM yellow_newest
"""


def reload_by_pickup_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply reissues by delete-and-insert on pickup month and count the remaining rows per file."""
    dataset = TripDataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    reissues.store_first_delivery(warehouse, dataset.raw(YELLOW))
    reissues.reload_by_pickup_month(warehouse, dataset.reissues())
    is_out_of_month = f"trunc({YELLOW.pickup}, 'month') IS DISTINCT FROM source_month"
    return (
        reissues.read_raw_with_revisions(warehouse)
        .groupBy("source_month", "revision")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr(f"count_if({is_out_of_month}) AS n_outside"),
        )
    )


RELOAD_BY_PICKUP_MONTH_SQL = f"""{TRIP_LAYERS_SQL}
SELECT source_month, revision, count(*) AS n_rows,
    count(*) FILTER (date_trunc('month', pickup_ts) IS DISTINCT FROM source_month) AS n_outside
FROM yellow_versions
LEFT JOIN (SELECT source_month AS deleted, max(revision) AS deleted_by FROM reissued GROUP BY 1)
    ON deleted = date_trunc('month', pickup_ts)
WHERE deleted IS NULL OR revision > 0 AND (deleted, deleted_by) <= (source_month, revision)
GROUP BY ALL
"""


def reissue_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unchanged, added and removed rows between each reissue and its previous revision."""
    return revisions.reissue_diff(*_read_yellow_revisions(TripDataset(spark, data_dir)))


REISSUE_DIFF_SQL = f"""{TRIP_LAYERS_SQL},
files AS (
    SELECT *, lag(revision, 1, 0) OVER (PARTITION BY source_month ORDER BY revision) AS previous
    FROM (SELECT DISTINCT source_month, revision FROM reissued)
),
earlier AS (
    SELECT v.* REPLACE (files.revision AS revision) FROM files JOIN yellow_versions AS v
    ON v.source_month = files.source_month AND v.revision = files.previous
),
changes AS (
    SELECT 'kept' AS change, * FROM (FROM reissued INTERSECT ALL FROM earlier)
    UNION ALL SELECT 'added', * FROM (FROM reissued EXCEPT ALL FROM earlier)
    UNION ALL SELECT 'withdrawn', * FROM (FROM earlier EXCEPT ALL FROM reissued)
)
SELECT source_month, revision, previous AS previous_revision,
    count(*) FILTER (change = 'kept') AS n_kept, count(*) FILTER (change = 'added') AS n_added,
    count(*) FILTER (change = 'withdrawn') AS n_withdrawn
FROM files JOIN changes USING (source_month, revision) GROUP BY ALL
"""


def upsert_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly yellow totals, then upsert only the months affected by reissues."""
    dataset = TripDataset(spark, data_dir)
    initial_trips, reissued_trips = _read_yellow_revisions(dataset)
    totals = MonthlyTotals(Warehouse.scratch(spark), dataset.rates())
    totals.rebuild(initial_trips)
    totals.apply(reissued_trips)
    return totals.read()


UPSERT_MONTHLY_TOTALS_SQL = f"""{TRIP_LAYERS_SQL}
SELECT date_trunc('month', pickup_ts)::TIMESTAMP AS month, count(*) AS n_trips,
    sum(trip_distance * factor / 1000) AS total_co2_kg
FROM yellow_newest JOIN factors USING (taxi_type)
WHERE year(pickup_ts) BETWEEN 2015 AND 2024 AND passenger_count <> 0
  AND trip_distance > 0 AND trip_distance <= 100
  AND (dropoff_ts IS NULL OR year(dropoff_ts) < 2025
       AND dropoff_ts BETWEEN pickup_ts AND pickup_ts + INTERVAL 24 HOURS)
GROUP BY ALL
"""
