"""CO2 time series. Trips are aggregated by day or month first to keep window partitions small."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.functions.clock import month_index, pickup_date, pickup_month
from cabcarbon.period import DEFAULT_PERIOD, Period
from cabcarbon.schema import SERVICE_NAMES


def totals(trips: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate trip count, miles and CO2 by ``keys``. ``n_measured`` counts non-null CO2."""
    return trips.groupBy(*keys).agg(
        F.expr("count(*) AS n_trips"),
        F.expr("count(trip_co2_kgs) AS n_measured"),
        F.expr("sum(trip_distance) AS total_miles"),
        F.expr("sum(trip_co2_kgs) AS total_co2_kg"),
    )


def monthly_co2_totals(trips: DataFrame) -> DataFrame:
    """Sum CO2 by service and pickup ``month``. Months without trips are omitted."""
    return totals(trips, "taxi_type", pickup_month()).selectExpr(
        "taxi_type", "CAST(pickup_month AS timestamp_ntz) AS month", "total_co2_kg"
    )


def monthly_co2_pivot(
    monthly: DataFrame, services: Sequence[str] = SERVICE_NAMES
) -> DataFrame:
    """Pivot monthly totals to one column per service. Missing totals are null, not 0."""
    service_names = sorted(services)
    pivoted = (
        monthly.groupBy("month").pivot("taxi_type", service_names).sum("total_co2_kg")
    )
    return pivoted.toDF("month", *map(str.lower, service_names)).orderBy("month")


def year_over_year(monthly: DataFrame) -> DataFrame:
    """Add calendar month-over-month and year-over-year ratios, and the year-to-date total."""
    month_window = Window.partitionBy("taxi_type").orderBy(month_index("month"))
    ytd_window = Window.partitionBy("taxi_type", F.year("month")).orderBy("month")
    total = F.sum("total_co2_kg")
    return monthly.withColumns(
        {
            "month_ratio": F.try_divide(
                "total_co2_kg", total.over(month_window.rangeBetween(-1, -1))
            ),
            "year_ratio": F.try_divide(
                "total_co2_kg", total.over(month_window.rangeBetween(-12, -12))
            ),
            "ytd_co2_kg": total.over(ytd_window),
        }
    )


def with_subtotal_keys(monthly: DataFrame) -> DataFrame:
    """Explode each monthly row into its six ``taxi_type`` and ``period`` subtotal keys.

    Using ``cube`` would expand every trip. Exploding monthly totals avoids inflating that scan.
    """
    periods = "array(left(string(pickup_month), 7), string(year(pickup_month)), 'ALL')"
    return monthly.withColumn(
        "taxi_type", F.expr("explode(array(taxi_type, 'ALL'))")
    ).withColumn("period", F.expr(f"explode({periods})"))


def calendar_rollup(trips: DataFrame) -> DataFrame:
    """Aggregate trips, miles and CO2 by service and month, with subtotals and a grand total."""
    return (
        with_subtotal_keys(totals(trips, "taxi_type", pickup_month()))
        .groupBy("taxi_type", "period")
        .agg(
            F.expr("sum(n_trips) AS n_trips"),
            F.expr("sum(total_miles) AS total_miles"),
            F.expr("sum(total_co2_kg) AS total_co2_kg"),
            F.expr("try_divide(sum(total_co2_kg), sum(n_measured)) AS avg_co2"),
        )
    )


def fill_missing_days(daily: DataFrame, period: Period) -> DataFrame:
    """Return a row per service and ``pickup_date`` in the period, zero-filling missing days."""
    day_window = Window.partitionBy("taxi_type").orderBy("day")
    # Each row fills the gap up to the next one; the first also fills the days before it.
    first_day = F.when(
        F.row_number().over(day_window) == 1, F.lit(period.start)
    ).otherwise(F.col("day"))
    last_day = F.coalesce(F.lead("day").over(day_window) - 1, F.lit(period.last_day))
    metric_columns = [
        name for name in daily.columns if name not in ("taxi_type", "pickup_date")
    ]
    return (
        daily.withColumnRenamed("pickup_date", "day")
        .withColumns({"first_day": first_day, "last_day": last_day})
        .selectExpr("*", "explode(sequence(first_day, last_day)) AS pickup_date")
        .selectExpr(
            "taxi_type",
            "pickup_date",
            *(f"if(pickup_date = day, {name}, 0) AS {name}" for name in metric_columns),
        )
    )


def daily_co2(trips: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Return zero-filled daily trip counts and CO2 for each service with trips in the period."""
    period_trips = trips.where(period.contains("pickup_ts"))
    daily = totals(period_trips, "taxi_type", pickup_date())
    return fill_missing_days(daily.drop("n_measured", "total_miles"), period)


def with_trailing_means(daily: DataFrame, spans: Sequence[int] = (7, 28)) -> DataFrame:
    """Add rolling means ``mean_<n>d`` to a gap-free daily series, null until the window is full."""
    day_window = Window.partitionBy("taxi_type").orderBy("pickup_date")
    day_number = F.row_number().over(day_window)
    mean = F.avg("total_co2_kg")
    return daily.withColumns(
        {
            f"mean_{span}d": F.when(
                day_number >= span, mean.over(day_window.rowsBetween(1 - span, 0))
            )
            for span in spans
        }
    )
