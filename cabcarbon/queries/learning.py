"""Queries that fit models to the trips and return their output with data for evaluation."""

from pyspark.sql import DataFrame, SparkSession

from cabcarbon.learning.anomalies import score_trips
from cabcarbon.learning.calendar_effects import fit_calendar_effects
from cabcarbon.learning.distance import impute_distance, predict_co2
from cabcarbon.learning.forecast import forecast_year
from cabcarbon.learning.level_shifts import detect_level_shifts
from cabcarbon.learning.zone_clusters import cluster_zones, build_zone_profiles
from cabcarbon.operators.facts import filter_pickup_window, with_timing
from cabcarbon.operators.series import daily_co2
from cabcarbon.period import Period
from cabcarbon.plans.dataset import TripDataset
from cabcarbon.schema import ROUTE_COLUMNS

TRAINING_YEARS = Period.of_years(2015, 2023)
TEST_YEAR = Period.of_years(2024, 2024)

# Trips picked up on these days of the month are held out of training to evaluate the imputation.
HELD_OUT_DAYS = (5, 10, 15, 20, 25, 30)

_TRIP_KEY = ("taxi_type", "pickup_ts", "dropoff_ts", *ROUTE_COLUMNS, "trip_distance")


def impute_missing_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict miles for trips with a null distance and for held-out trips with a known one."""
    trips = TripDataset(spark, data_dir).trips()
    is_missing_or_held_out = (
        f"trip_distance IS NULL OR day(pickup_ts) IN {HELD_OUT_DAYS}"
    )
    imputed = impute_distance(
        trips.where(f"NOT ({is_missing_or_held_out})"),
        trips.where(is_missing_or_held_out),
    )
    return imputed.select(*_TRIP_KEY, "predicted_miles")


def predict_trip_co2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict CO2 for each test-year trip from pre-trip features, training on earlier years."""
    trips = TripDataset(spark, data_dir).measured_trips()
    predictions = predict_co2(
        filter_pickup_window(trips, TRAINING_YEARS),
        filter_pickup_window(trips, TEST_YEAR),
    )
    return predictions.select(
        "taxi_type", "pickup_ts", *ROUTE_COLUMNS, "trip_co2_kgs", "predicted_co2_kgs"
    )


def forecast_monthly_co2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each service's monthly CO2 for the test year from the preceding years."""
    daily_totals = daily_co2(TripDataset(spark, data_dir).measured_trips())
    return forecast_year(daily_totals, TEST_YEAR.start.year)


def calendar_effects_on_co2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return additive hour, weekday and month effects on CO2 per trip, with unadjusted means."""
    return fit_calendar_effects(
        with_timing(TripDataset(spark, data_dir).measured_trips())
    )


def cluster_zone_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into four clusters by their time-of-day trip profiles."""
    return cluster_zones(build_zone_profiles(TripDataset(spark, data_dir).trips()))


def score_anomalous_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid trip an anomaly score to identify likely meter faults."""
    trips = TripDataset(spark, data_dir).trips()
    return score_trips(trips.select(*_TRIP_KEY, "ratecodeid", "fare_amount"))


def detect_emission_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates of level shifts in each service's daily CO2 series."""
    return detect_level_shifts(TripDataset(spark, data_dir).measured_trips())
