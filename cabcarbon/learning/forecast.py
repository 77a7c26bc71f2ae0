"""Forecast a year of monthly CO2 from prior years."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.functions.clock import month_start

# Fraction of last year's log growth that is expected to continue.
_TREND_DAMPING = 0.6
# Year-over-year changes beyond this factor are treated as shocks rather than trend and clipped.
_MAX_GROWTH = 1.5
# Weight of the seasonal naive forecast, which retains patterns the seasonal index misses.
_REPEAT_WEIGHT = 0.25


def forecast_year(daily: DataFrame, year: int) -> DataFrame:
    """Return forecast, actual and prior-year CO2 for each service and month of ``year``.

    ``daily`` must cover whole years without gaps. The model multiplies level, seasonality and
    damped growth. Each component uses only data from before ``year`` and is based on medians,
    making it robust to outliers such as a missing file or a lockdown.
    """
    service_window = Window.partitionBy("taxi_type")
    year_window = Window.partitionBy("taxi_type", F.year("month"))
    month_window = Window.partitionBy("taxi_type", F.month("month"))

    def median_level(past_year: int) -> Column:
        return F.expr(f"median(if(year(month) = {past_year}, seasonless, NULL))").over(
            service_window
        )

    growth = "coalesce(try_divide(level, earlier_level), 1)"
    clipped_growth = f"least(greatest({growth}, 1 / {_MAX_GROWTH}), {_MAX_GROWTH})"
    modelled = f"level * season * pow({clipped_growth}, {_TREND_DAMPING})"
    return (
        daily.groupBy("taxi_type", month_start("pickup_date").alias("month"))
        .agg(F.expr("sum(total_co2_kg) AS actual_co2_kg"))
        .selectExpr("*", f"if(year(month) < {year}, actual_co2_kg, NULL) AS known")
        .withColumn(
            "relative", F.try_divide("known", F.median("known").over(year_window))
        )
        .withColumn(
            "season", F.coalesce(F.median("relative").over(month_window), F.lit(1.0))
        )
        .withColumn(
            "last_year_co2_kg", F.lag("known", 12).over(service_window.orderBy("month"))
        )
        .withColumn("seasonless", F.try_divide("known", "season"))
        .withColumns(
            {"level": median_level(year - 1), "earlier_level": median_level(year - 2)}
        )
        .where(f"year(month) = {year}")
        .selectExpr(
            "taxi_type",
            "month",
            "actual_co2_kg",
            "last_year_co2_kg",
            f"greatest(0D, {_REPEAT_WEIGHT} * last_year_co2_kg + {1 - _REPEAT_WEIGHT} * {modelled})"
            " AS forecast_co2_kg",
        )
    )
