"""Approximate queries based on sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession

from cabcarbon.operators import estimates
from cabcarbon.operators.facts import with_timing
from cabcarbon.plans.dataset import TripDataset
from cabcarbon.queries.shared_sql import TRIP_LAYERS_SQL


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and upper quantiles of CO2, distance and duration per service and year."""
    return estimates.trip_quantiles(
        with_timing(TripDataset(spark, data_dir).measured_trips())
    )


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct routes per month, per year and overall."""
    return estimates.estimate_distinct_routes(TripDataset(spark, data_dir).trips())


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routes that account for at least 0.2% of a service's trips."""
    return estimates.find_frequent_routes(TripDataset(spark, data_dir).trips())


APPROX_HEAVY_ROUTES_SQL = f"""{TRIP_LAYERS_SQL}
SELECT taxi_type, pulocationid, dolocationid, count(*) AS approx_trips,
    sum(count(*)) OVER (PARTITION BY taxi_type)::BIGINT AS n_service_trips
FROM trips WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY taxi_type, pulocationid, dolocationid QUALIFY 500 * approx_trips >= n_service_trips
"""


def approx_co2_from_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each service's total CO2, with a standard error, from a 10% sample of its trips."""
    return estimates.estimate_co2_from_sample(
        TripDataset(spark, data_dir).measured_trips()
    )


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 20 valid trips per service and month."""
    return estimates.stratified_sample(TripDataset(spark, data_dir).trips())
