"""Emission factors: grams of CO2 per mile for each service, derived from the vehicle table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.functions.measures import service_index
from cabcarbon.schema import SERVICES

# Matches plain numbers. A cast alone would accept "NaN", "Infinity" and "12d", corrupting averages.
_NUMBER_PATTERN = r"\A *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def parse_emission_rate() -> Column:
    """Parse the manually entered ``co2_grams_per_mile`` as a double, or null if not numeric."""
    raw_rate = F.col("co2_grams_per_mile").cast("string")
    return F.when(raw_rate.rlike(_NUMBER_PATTERN), raw_rate.try_cast("double"))


def normalize_vehicles(vehicles: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each vehicle's lowercase ``taxi_type``, numeric emission rate and ``extra_cols``.

    A vehicle maps to the first service whose colour appears in its name, ignoring case.
    Vehicles without a service or a numeric rate are dropped.
    """
    name = F.col("vehicle_type")
    colour = F.coalesce(
        *(F.when(name.rlike(f"(?i){s.colour}"), s.colour) for s in SERVICES)
    )
    return vehicles.select(
        colour.alias("taxi_type"),
        parse_emission_rate().alias("co2_grams_per_mile"),
        *extra_cols,
    ).where("taxi_type IS NOT NULL AND co2_grams_per_mile IS NOT NULL")


def emission_factors(vehicles: DataFrame) -> DataFrame:
    """Build the lookup table of mean vehicle emission rates per service."""
    return (
        normalize_vehicles(vehicles)
        .groupBy("taxi_type")
        .agg(F.avg("co2_grams_per_mile").alias("co2_grams_per_mile"))
        .orderBy("taxi_type")
    )


def join_emission_factors(trips: DataFrame, factors: DataFrame) -> DataFrame:
    """Add ``co2_grams_per_mile`` to trips, dropping those whose service has no emission factor.

    Services match case-insensitively, and multiple rates for the same service are averaged. That
    leaves at most one row per service, so the broadcast is safe and the join cannot fan out.
    """
    join_key = service_index()
    service_factors = factors.groupBy(join_key.alias("_service")).agg(
        F.expr("avg(co2_grams_per_mile) AS co2_grams_per_mile")
    )
    keyed_trips = trips.withColumn("_service", join_key)
    return keyed_trips.join(F.broadcast(service_factors), "_service").drop("_service")
