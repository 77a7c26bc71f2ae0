"""Build the trip and enriched fact tables from cleaned rows, without shuffling trip data."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.frames import union_all
from cabcarbon.functions.clock import SECONDS_PER_HOUR, SECONDS_PER_MINUTE, year_start
from cabcarbon.functions.measures import (
    avg_mph,
    calendar_features,
    co2_kg,
    trip_seconds,
)
from cabcarbon.operators.conform import standardize
from cabcarbon.operators.factors import join_emission_factors
from cabcarbon.period import DEFAULT_PERIOD, Period
from cabcarbon.schema import Service

STAGED_COLUMNS = (
    "pickup_ts",
    "dropoff_ts",
    "trip_distance",
    "passenger_count",
    "taxi_type",
)
FACT_COLUMNS = (
    "taxi_type",
    "pickup_ts",
    "dropoff_ts",
    "passenger_count",
    "trip_distance",
)
CALENDAR_COLUMNS = ("hour_of_day", "day_of_week", "week_of_year", "month_of_year")
ENRICHED_COLUMNS = (
    *FACT_COLUMNS,
    "trip_duration_minutes",
    "trip_duration_hours",
    "avg_mph",
    "trip_co2_kgs",
    *CALENDAR_COLUMNS,
)

SAMPLE_SIZE = 1_000


def stage_trips(cleaned_trips: DataFrame, service: Service) -> DataFrame:
    """Select the columns the fact tables need, with standardized names and a service tag."""
    return standardize(cleaned_trips, service).select(*STAGED_COLUMNS)


def filter_pickup_window(
    trips: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Filter to trips picked up within ``period``. Trips with a null pickup time are dropped."""
    return trips.where(period.contains("pickup_ts"))


def union_trips(*staged_dfs: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Union the staged trips within ``period`` into the trip fact table, keeping duplicates."""
    return filter_pickup_window(union_all(staged_dfs), period).select(*FACT_COLUMNS)


def with_timing(trips: DataFrame) -> DataFrame:
    """Add ``trip_seconds``, duration in minutes and hours, ``avg_mph`` and calendar features."""
    pickup = F.col("pickup_ts")
    seconds = F.col("trip_seconds")
    return trips.withColumn(
        "trip_seconds", trip_seconds(pickup, F.col("dropoff_ts"))
    ).withColumns(
        {
            "trip_duration_minutes": seconds / float(SECONDS_PER_MINUTE),
            "trip_duration_hours": seconds / float(SECONDS_PER_HOUR),
            "avg_mph": avg_mph(F.col("trip_distance"), seconds),
            **calendar_features(pickup),
        }
    )


def with_co2(trips: DataFrame, factors: DataFrame) -> DataFrame:
    """Add the service's ``co2_grams_per_mile`` and the resulting ``trip_co2_kgs``."""
    return join_emission_factors(trips, factors).withColumn(
        "trip_co2_kgs", co2_kg(F.col("trip_distance"), F.col("co2_grams_per_mile"))
    )


def enrich_trips(
    trips: DataFrame, factors: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Enrich the trips within ``period`` with duration, speed, CO2 and calendar features."""
    period_trips = filter_pickup_window(trips, period)
    return with_timing(with_co2(period_trips, factors)).select(*ENRICHED_COLUMNS)


def audit_taxi_types(trips: DataFrame) -> DataFrame:
    """Report each service's trip count and first and last pickup year, by descending count."""
    return (
        trips.groupBy(F.upper("taxi_type").alias("taxi_type"))
        .agg(
            F.count("*").alias("n_trips"),
            year_start(F.min("pickup_ts")).alias("first_year_seen"),
            year_start(F.max("pickup_ts")).alias("last_year_seen"),
        )
        .orderBy(F.desc("n_trips"), "taxi_type")
    )


def sample_day(
    trips: DataFrame, day: date = DEFAULT_PERIOD.start, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Sample up to ``size`` trips picked up on ``day`` for inspection.

    Taking the smallest row hashes spreads the sample over the day and both services, and keeps it
    deterministic across builds.
    """
    day_trips = filter_pickup_window(trips, Period.of_day(day))
    return day_trips.orderBy(F.xxhash64(*FACT_COLUMNS), *FACT_COLUMNS).limit(size)
