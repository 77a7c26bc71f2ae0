"""Duration, speed, CO2 and calendar features of a single trip."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabcarbon.functions.clock import SECONDS_PER_HOUR, to_seconds
from cabcarbon.schema import SERVICE_NAMES

GRAMS_PER_KG = 1000.0

# Short weekday names, in the order of ``day_of_week``.
WEEKDAY_NAMES = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")


def service_index() -> Column:
    """Map ``taxi_type`` (case-insensitive) to its service index, a cheaper key than the string."""
    cases = " ".join(
        f"WHEN '{name}' THEN {index}" for index, name in enumerate(SERVICE_NAMES)
    )
    return F.expr(f"CASE upper(taxi_type) {cases} END")


def trip_seconds(pickup: Column, dropoff: Column) -> Column:
    """Return seconds between the timestamps, each truncated to a second; 0 if negative or null."""
    return F.greatest(to_seconds(dropoff) - to_seconds(pickup), F.lit(0))


def avg_mph(miles: Column, seconds: Column) -> Column:
    """Return the uncapped average speed in mph, or 0 for a zero-duration trip."""
    return F.when(seconds > 0, miles / (seconds / float(SECONDS_PER_HOUR))).otherwise(
        0.0
    )


def co2_kg(miles: Column, grams_per_mile: Column) -> Column:
    """Return the kilograms of CO2 emitted over a distance."""
    return miles * grams_per_mile / GRAMS_PER_KG


def date_features(date_col: Column | str) -> dict[str, Column]:
    """Extract the weekday (0 is Sunday), ISO week and month from a date or timestamp."""
    return {
        "day_of_week": (F.dayofweek(date_col) - 1).cast("long"),
        "week_of_year": F.weekofyear(date_col).cast("long"),
        "month_of_year": F.month(date_col).cast("long"),
    }


def calendar_features(pickup: Column | str) -> dict[str, Column]:
    """Extract the hour (0-23) of a timestamp, followed by its :func:`date_features`."""
    return {"hour_of_day": F.hour(pickup).cast("long"), **date_features(pickup)}


def weekday_label(day_of_week: Column) -> Column:
    """Return the short weekday name. 0 and 7 are Sunday; values outside 0-7 are cast to string."""
    name = F.get(F.lit(list(WEEKDAY_NAMES)), (day_of_week % 7).cast("int"))
    return F.when(day_of_week.between(0, 7), name).otherwise(day_of_week.cast("string"))
