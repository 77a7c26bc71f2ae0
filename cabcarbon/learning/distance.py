"""Predict trip distance from post-trip meter data or from the zones known at booking time.

Both models fit log distance, so errors are relative and the few extreme outliers that pass
cleaning have little effect on predictions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.functions.measures import co2_kg
from cabcarbon.learning.group_means import (
    LOG_MILES,
    MIN_MILES,
    ZONE_PAIR,
    fit_group_means,
    log_bucket_sql,
)
from cabcarbon.operators.cleaning import MAX_MILES
from cabcarbon.operators.facts import with_timing
from cabcarbon.schema import ROUTE_COLUMNS

# Features available after dropoff. The year is included because tariffs change over time.
_METER_FEATURE_GROUPS = (
    ("year(pickup_ts)", "ratecodeid", "fare_band", "duration_band"),
    ("year(pickup_ts)", "ratecodeid", "fare_band"),
    ("fare_band",),
    ("hour_of_day", "duration_band"),
    ZONE_PAIR,
    ("pulocationid",),
)

# Features available before pickup.
_BOOKING_FEATURE_GROUPS = (
    ROUTE_COLUMNS,
    ZONE_PAIR,
    ("pulocationid",),
    ("dolocationid",),
    ("taxi_type", "hour(pickup_ts)"),
)


def _with_meter_buckets(trips: DataFrame) -> DataFrame:
    # Use the absolute fare because a reversal negates the original trip's fare.
    return with_timing(trips).selectExpr(
        "*",
        f"{log_bucket_sql('abs(fare_amount)', 16)} AS fare_band",
        f"{log_bucket_sql('trip_seconds', 4)} AS duration_band",
    )


def impute_distance(train_df: DataFrame, trips: DataFrame) -> DataFrame:
    """Add ``predicted_miles`` to ``trips`` from fare, duration and zones, not recorded distance."""
    model = fit_group_means(
        _with_meter_buckets(train_df), LOG_MILES, _METER_FEATURE_GROUPS
    )
    clipped_miles = f"least(greatest(exp(log_miles), {MIN_MILES}), {MAX_MILES})"
    return model.predict(_with_meter_buckets(trips), "log_miles").selectExpr(
        *trips.columns,
        f"if(log_miles IS NULL, NULL, {clipped_miles}) AS predicted_miles",
    )


def predict_co2(train_df: DataFrame, trips: DataFrame) -> DataFrame:
    """Add ``predicted_co2_kgs`` to ``trips`` based on service, zones and pickup time.

    One distance model covers both services. Each trip needs an emission factor to convert to CO2.
    """
    model = fit_group_means(train_df, LOG_MILES, _BOOKING_FEATURE_GROUPS)
    predicted_co2 = co2_kg(F.exp("log_miles"), F.col("co2_grams_per_mile"))
    return model.predict(trips, "log_miles").select(
        *trips.columns, predicted_co2.alias("predicted_co2_kgs")
    )
