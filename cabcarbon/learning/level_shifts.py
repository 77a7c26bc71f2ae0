"""Detect level shifts (change points) in each service's daily CO2."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cabcarbon.functions.clock import pickup_date
from cabcarbon.operators.series import fill_missing_days
from cabcarbon.period import DEFAULT_PERIOD, Period


def detect_level_shifts(
    trips: DataFrame,
    period: Period = DEFAULT_PERIOD,
    window_days: int = 56,
    min_score: float = 4.5,
    min_ratio: float = 1.25,
) -> DataFrame:
    """Return one row per service and ``shift_date``, the first day of a new daily CO2 level.

    After capping outliers and adjusting for weekday and season, the mean of the ``window_days``
    starting on each day is compared with that of the preceding window. ``level_ratio`` is the
    drift-adjusted ratio of the means and ``score`` is Welch's t-statistic. A day is reported if
    both meet their thresholds and no day within ``window_days`` scores higher. Months with no
    source file are skipped as missing data rather than counted as zero emissions.
    """
    by_day = Window.partitionBy("taxi_type").orderBy("pickup_date")
    before = by_day.rowsBetween(-window_days, -1)
    after = by_day.rowsBetween(0, window_days - 1)
    mean = F.avg("adjusted")
    variance = F.var_samp("adjusted")
    n_days = F.count("adjusted")
    scored = (
        _with_seasonal_adjustment(_daily_co2_for_loaded_months(trips, period))
        .withColumns(
            {
                "co2_kg_before": mean.over(before),
                "co2_kg_after": mean.over(after),
                "error": F.sqrt(
                    (variance.over(before) + variance.over(after)) / window_days
                ),
                "n_days": n_days.over(before) + n_days.over(after),
            }
        )
        .where(f"n_days = {2 * window_days}")
        .withColumn(
            "drift",
            F.expr(
                "median(try_divide(co2_kg_after, co2_kg_before)) OVER (PARTITION BY taxi_type)"
            ),
        )
        .selectExpr("*", "co2_kg_before * coalesce(drift, 1) AS expected")
        .selectExpr(
            "*",
            "try_divide(co2_kg_after, expected) AS level_ratio",
            "try_divide(abs(co2_kg_after - expected),"
            " error + 1e-6 * abs(co2_kg_after + expected)) AS score",
        )
    )
    local_peak_date = F.expr("max_by(pickup_date, score)").over(
        by_day.rowsBetween(-window_days, window_days)
    )
    return (
        scored.withColumn("shift_date", local_peak_date)
        .where(f"shift_date = pickup_date AND score >= {min_score}")
        .where(
            f"greatest(co2_kg_after, expected) >= {min_ratio} * least(co2_kg_after, expected)"
        )
        .select(
            "taxi_type",
            "shift_date",
            "co2_kg_before",
            "co2_kg_after",
            "level_ratio",
            "score",
        )
    )


def _daily_co2_for_loaded_months(trips: DataFrame, period: Period) -> DataFrame:
    """Return gap-filled daily CO2 for months that have trips from their own source file."""
    daily = (
        trips.where(period.contains("pickup_ts"))
        .groupBy("taxi_type", pickup_date())
        .agg(
            F.expr("sum(trip_co2_kgs) AS total_co2_kg"),
            F.expr(
                "count_if(source_month = trunc(pickup_ts, 'month')) AS n_in_own_file"
            ),
        )
    )
    month_window = Window.partitionBy("taxi_type", F.trunc("pickup_date", "month"))
    return (
        fill_missing_days(daily, period)
        .withColumn("delivered", F.sum("n_in_own_file").over(month_window) > 0)
        .where("delivered")
    )


def _with_seasonal_adjustment(daily: DataFrame) -> DataFrame:
    """Compute ``adjusted`` CO2 by capping outliers and dividing by weekday and month factors."""
    service_window = Window.partitionBy("taxi_type")
    by_day = service_window.orderBy("pickup_date")

    def window_by(partition_expr: str) -> WindowSpec:
        return Window.partitionBy("taxi_type", F.expr(partition_expr))

    quartiles = F.expr("percentile(total_co2_kg, array(0.25, 0.75))")
    mean = F.avg("capped")
    # Use a centred 365-day moving average; a calendar-year mean would turn trend into steps.
    moving_avg = (
        F.lead("so_far", 182).over(by_day) - F.lag("so_far", 183).over(by_day)
    ) / 365
    return (
        daily.withColumn("q", quartiles.over(by_day.rowsBetween(-14, 14)))
        # Cap at Tukey's upper fence, unless it is 0 because most days have no trips.
        .selectExpr(
            "*", "least(total_co2_kg, nullif(q[1] + 1.5 * (q[1] - q[0]), 0)) AS capped"
        )
        .withColumns(
            {
                "so_far": F.sum("capped").over(by_day),
                "overall_mean": mean.over(service_window),
                "weekday_mean": mean.over(window_by("weekday(pickup_date)")),
                "month_mean": mean.over(window_by("trunc(pickup_date, 'month')")),
            }
        )
        .withColumn("relative", F.try_divide("month_mean", moving_avg))
        .withColumn(
            "season", F.median("relative").over(window_by("month(pickup_date)"))
        )
        .selectExpr(
            "*",
            "try_divide(weekday_mean, overall_mean) * coalesce(season, 1) AS factor",
        )
        .selectExpr(
            "taxi_type",
            "pickup_date",
            "coalesce(try_divide(capped, factor), capped) AS adjusted",
        )
    )
