"""Time-interval analyses of trip activity, with microsecond precision."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    from_micros,
    to_micros,
)

_SLOT_MICROS = 2 * MICROS_PER_MINUTE


def _to_intervals(trips: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert each trip to a half-open interval ``[start, stop)`` in microseconds."""
    return trips.select(
        "taxi_type",
        *extra_cols,
        to_micros(F.col("pickup_ts")).alias("start"),
        to_micros(F.col("dropoff_ts")).alias("stop"),
    )


def _split_intervals(intervals: DataFrame, unit_micros: int) -> DataFrame:
    """Split non-empty intervals at multiples of ``unit_micros``, indexed by ``unit``."""
    return intervals.selectExpr(
        "*",
        f"explode(sequence(start div {unit_micros}, (stop - 1) div {unit_micros})) AS unit",
    ).selectExpr(
        "*",
        f"greatest(start, unit * {unit_micros}) AS piece_start",
        f"least(stop, (unit + 1) * {unit_micros}) AS piece_stop",
    )


def allocate_co2_by_hour(trips: DataFrame) -> DataFrame:
    """Aggregate CO2 per service and hour, prorating each trip's CO2 over its duration.

    A trip with zero duration or no drop-off is allocated entirely to its pickup hour.
    """
    intervals = _to_intervals(trips, "trip_co2_kgs").withColumn(
        "stop", F.expr("greatest(stop, start + 1)")
    )
    return (
        _split_intervals(intervals, MICROS_PER_HOUR)
        .groupBy("taxi_type", "unit")
        .agg(
            F.expr("count(*) AS n_trips"),
            F.expr(
                "sum(trip_co2_kgs * ((piece_stop - piece_start) / (stop - start))) AS co2_kg"
            ),
        )
        .select(
            "taxi_type",
            from_micros(F.col("unit") * MICROS_PER_HOUR).alias("hour_start"),
            "n_trips",
            "co2_kg",
        )
    )


def compute_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Return the peak number of concurrent trips per service and day, and when it first occurs.

    Uses a sweep line: a running sum of the net starts and ends at each timestamp. To avoid sorting
    a busy day in a single task, the net change and local peak are computed per two-minute slot and
    then combined per day.
    """
    deltas = (
        _split_intervals(
            _to_intervals(trips.where("dropoff_ts > pickup_ts")), MICROS_PER_DAY
        )
        .selectExpr(
            "taxi_type", "stack(2, piece_start, 1, piece_stop, -1) AS (at, step)"
        )
        # The running sum resets each day, so drop end events that fall on midnight.
        .where(f"step = 1 OR at % {MICROS_PER_DAY} > 0")
        .groupBy("taxi_type", "at")
        .agg(F.expr("sum(step) AS step"))
        .selectExpr("*", f"at div {_SLOT_MICROS} AS slot")
    )
    slot_window = Window.partitionBy("slot", "taxi_type").orderBy("at")
    running_window = slot_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    slot_stats = (
        deltas.withColumn("rise", F.sum("step").over(running_window))
        .groupBy("slot", "taxi_type")
        .agg(
            F.expr("sum(step) AS step"),
            F.expr("max(struct(rise, -at AS earliness)) AS top"),
        )
        .selectExpr("*", f"slot div {MICROS_PER_DAY // _SLOT_MICROS} AS day")
    )
    day_window = Window.partitionBy("day", "taxi_type").orderBy("slot")
    peak_ts = from_micros(-F.col("top.earliness"))
    return (
        slot_stats.withColumn(
            "level", F.sum("step").over(day_window) + F.expr("top.rise - step")
        )
        .groupBy("day", "taxi_type")
        .agg(F.expr("max(struct(level, top.earliness)) AS top"))
        .select(
            "taxi_type",
            peak_ts.cast("date").alias("service_date"),
            F.col("top.level").alias("peak_trips"),
            peak_ts.alias("peak_ts"),
        )
    )
