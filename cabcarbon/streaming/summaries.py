"""Streaming jobs that maintain summary tables: monthly totals, zone windows and top trips.

Each job consumes :func:`cabcarbon.streaming.sources.trip_stream`. A late-arriving trip updates
its month, window or ranking, with no limit on lateness.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabcarbon.frames import create_small_dataframe
from cabcarbon.functions.clock import pickup_month, pickup_year
from cabcarbon.operators.facts import with_co2
from cabcarbon.operators.series import totals
from cabcarbon.period import DEFAULT_PERIOD, Period
from cabcarbon.plans.dataset import valid_trips
from cabcarbon.sources.warehouse import Warehouse
from cabcarbon.streaming.sinks import MergedSummaryTable, start_stream, state_partitions

MONTHLY_TABLE = "live_monthly_co2"
WINDOWS_TABLE = "live_zone_windows"
TOP_TRIPS_TABLE = "live_top_trips"

# A few hundred aggregates need few state partitions, regardless of the cluster's shuffle size.
_MONTHLY_STATE_PARTITIONS = 8
_SALT_BUCKETS_PER_ZONE = 16


def _get_valid_trips_with_co2(
    rows: DataFrame, factors: DataFrame, period: Period
) -> DataFrame:
    return with_co2(
        valid_trips(rows, period).where("trip_distance IS NOT NULL"), factors
    )


def start_monthly_totals(
    rows: DataFrame,
    factors: DataFrame,
    warehouse: Warehouse,
    period: Period = DEFAULT_PERIOD,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain trip counts and CO2 totals per service and pickup month.

    The state store holds one row per service and month of the period. Each batch emits the
    updated totals, and each updated row overwrites its own table partition.
    """
    trips_df = with_co2(valid_trips(rows, period), factors)
    partition_columns = ["taxi_type", "pickup_month"]
    monthly_df = totals(trips_df, "taxi_type", pickup_month()).selectExpr(
        "CAST(pickup_month AS timestamp_ntz) AS month",
        "n_trips",
        "total_co2_kg",
        *partition_columns,
    )
    warehouse.ensure_table(MONTHLY_TABLE, monthly_df.schema, partition_columns)

    def upsert(updates_df: DataFrame, _batch_id: int) -> None:
        warehouse.replace_partitions(MONTHLY_TABLE, updates_df)

    with state_partitions(rows.sparkSession, _MONTHLY_STATE_PARTITIONS):
        return start_stream(
            monthly_df, warehouse, MONTHLY_TABLE, upsert, every, output_mode="update"
        )


def start_zone_windows(
    rows: DataFrame,
    factors: DataFrame,
    warehouse: Warehouse,
    period: Period = DEFAULT_PERIOD,
    every: str | None = None,
    length: str = "1 hour",
    slide: str = "30 minutes",
) -> StreamingQuery:
    """Maintain trip counts and CO2 totals per pickup zone and sliding window, across services.

    Windows never close, so the totals are stored in the table instead of a state store.
    """
    trips_df = _get_valid_trips_with_co2(rows, factors, period).where(
        "pulocationid IS NOT NULL"
    )
    windowed_df = trips_df.withColumn(
        "window", F.window("pickup_ts", length, slide)
    ).selectExpr(
        "pulocationid",
        "window.start AS window_start",
        "trunc(window.start, 'month') AS window_month",
        "1L AS n_trips",
        "trip_co2_kgs AS total_co2_kg",
    )

    def aggregate_windows(partial_totals_df: DataFrame) -> DataFrame:
        return partial_totals_df.groupBy(
            "pulocationid", "window_start", "window_month"
        ).agg(
            F.expr("sum(n_trips) AS n_trips"),
            F.expr("sum(total_co2_kg) AS total_co2_kg"),
        )

    table = MergedSummaryTable(
        warehouse, WINDOWS_TABLE, windowed_df.schema, aggregate_windows, "window_month"
    )
    return start_stream(windowed_df, warehouse, table.name, table.fold_in, every)


def start_top_trips(
    rows: DataFrame,
    factors: DataFrame,
    warehouse: Warehouse,
    period: Period = DEFAULT_PERIOD,
    every: str | None = None,
    n_trips: int = 10,
) -> StreamingQuery:
    """Maintain the top ``n_trips`` trips by CO2 for each service and year.

    Only new trips that could reach the top N are sorted. Each batch is hashed into buckets, and
    the bucket maxima are ranked together with the stored top trips. The Nth value is a lower
    bound for the new top N, so trips below it are filtered out.
    """
    trips_df = _get_valid_trips_with_co2(rows, factors, period).select(
        "taxi_type", pickup_year(), "pickup_ts", "trip_distance", "trip_co2_kgs"
    )
    group_keys = ["taxi_type", "pickup_year"]
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.desc("trip_co2_kgs"), "pickup_ts", F.desc("trip_distance")
    )

    def select_top_trips(candidates_df: DataFrame) -> DataFrame:
        ranked_df = candidates_df.withColumn(
            "co2_rank", F.row_number().over(rank_window)
        )
        return ranked_df.where(f"co2_rank <= {n_trips}")

    table = MergedSummaryTable(
        warehouse, TOP_TRIPS_TABLE, select_top_trips(trips_df).schema, select_top_trips
    )

    def merge_candidates(batch_df: DataFrame, batch_id: int) -> None:
        bucket = F.pmod(
            F.xxhash64("pickup_ts"), F.lit(_SALT_BUCKETS_PER_ZONE * max(n_trips, 1))
        )
        bucket_max_df = batch_df.groupBy(*group_keys, bucket).agg(
            F.max("trip_co2_kgs").alias("bar")
        )
        existing_df = warehouse.read(table.name).selectExpr(
            *group_keys, "trip_co2_kgs AS bar"
        )
        rank = F.row_number().over(
            Window.partitionBy(*group_keys).orderBy(F.desc("bar"))
        )
        ranked_df = existing_df.union(
            bucket_max_df.select(*existing_df.columns)
        ).withColumn("place", rank)
        # Collect first (one row per group), because a broadcast could time out on a long scan.
        threshold_rows = ranked_df.where(f"place = {n_trips}").drop("place").collect()
        thresholds_df = F.broadcast(
            create_small_dataframe(warehouse.spark, threshold_rows, existing_df.schema)
        )
        candidates_df = batch_df.join(thresholds_df, group_keys, "left").where(
            "bar IS NULL OR trip_co2_kgs >= bar"
        )
        table.fold_in(candidates_df.drop("bar"), batch_id)

    return start_stream(trips_df, warehouse, table.name, merge_candidates, every)
