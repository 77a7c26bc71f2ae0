"""CO2 aggregations by zone, borough and route.

Trips are pre-aggregated per zone or route before any join or ranking. This avoids data skew from
busy zones, and the zone lookup table is never joined to individual trips.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.frames import join_lookup_table
from cabcarbon.functions.clock import pickup_year
from cabcarbon.functions.measures import co2_kg
from cabcarbon.functions.numbers import round_for_comparison
from cabcarbon.operators.ordering import exact_median
from cabcarbon.operators.series import totals
from cabcarbon.schema import ROUTE_COLUMNS
from cabcarbon.session import checkpoint_and_count

UNKNOWN_BOROUGH = "Unknown"

# Route totals that agree to this many decimals are tied.
_TIE_DECIMALS = 6
# Keeps a distance that is exactly on the outlier threshold from counting as above it.
_TOLERANCE_MILES = 0.001


def filter_known_routes(trips: DataFrame) -> DataFrame:
    """Return the trips with non-null pickup and dropoff zones."""
    return trips.where("pulocationid IS NOT NULL AND dolocationid IS NOT NULL")


def zone_co2_totals(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute CO2 and its annual share per service, year and pickup zone; keep unmatched zones."""
    year_total = F.sum("total_co2_kg").over(
        Window.partitionBy("taxi_type", "pickup_year")
    )
    return (
        totals(trips, "taxi_type", pickup_year(), "pulocationid")
        .join(
            zones.withColumnRenamed("locationid", "pulocationid"),
            "pulocationid",
            "left",
        )
        .select(
            "taxi_type",
            "pickup_year",
            "pulocationid",
            "borough",
            "zone_name",
            "n_trips",
            "total_co2_kg",
            F.try_divide("total_co2_kg", year_total).alias("co2_share"),
        )
    )


def borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips, miles and CO2 per service, origin borough and destination borough."""
    origins = zones.selectExpr("locationid AS pulocationid", "borough AS from_borough")
    destinations = zones.selectExpr(
        "locationid AS dolocationid", "borough AS to_borough"
    )
    return (
        totals(trips, "taxi_type", *ROUTE_COLUMNS)
        .join(origins, "pulocationid", "left")
        .join(destinations, "dolocationid", "left")
        .fillna(UNKNOWN_BOROUGH, ["from_borough", "to_borough"])
        .groupBy("taxi_type", "from_borough", "to_borough")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_trips", "total_miles", "total_co2_kg")
            )
        )
    )


def top_routes_by_co2(trips: DataFrame, n_routes: int = 20) -> DataFrame:
    """Return the top routes by CO2 per service and year, breaking ties by ascending zone ids."""
    rank_window = Window.partitionBy("taxi_type", "pickup_year").orderBy(
        round_for_comparison("total_co2_kg", _TIE_DECIMALS).desc(), *ROUTE_COLUMNS
    )
    return (
        totals(filter_known_routes(trips), "taxi_type", pickup_year(), *ROUTE_COLUMNS)
        .withColumn("co2_rank", F.row_number().over(rank_window))
        .where(f"co2_rank <= {n_routes}")
        .select(
            "taxi_type",
            "pickup_year",
            "co2_rank",
            *ROUTE_COLUMNS,
            "n_trips",
            "total_co2_kg",
        )
    )


def route_medians(trips: DataFrame, min_trips: int) -> DataFrame:
    """Compute exact ``median_miles`` for routes with at least ``min_trips`` non-null distances."""
    medians = exact_median(filter_known_routes(trips), ROUTE_COLUMNS, "trip_distance")
    return medians.where(f"n_values >= {min_trips}").selectExpr(
        *ROUTE_COLUMNS, "median AS median_miles"
    )


def route_distance_outliers(
    trips: DataFrame, multiplier: float = 3, min_trips: int = 10
) -> DataFrame:
    """Return rated trips longer than ``multiplier`` times their route's median, with excess CO2."""
    medians, n_routes = checkpoint_and_count(route_medians(trips, min_trips))
    excess_co2 = co2_kg(
        F.expr("trip_distance - median_miles"), F.col("co2_grams_per_mile")
    )
    return (
        join_lookup_table(trips, medians, n_routes, ROUTE_COLUMNS)
        .where(f"trip_distance > {multiplier} * median_miles + {_TOLERANCE_MILES}")
        .select(
            "taxi_type",
            "pickup_ts",
            *ROUTE_COLUMNS,
            "trip_distance",
            "median_miles",
            excess_co2.alias("excess_co2_kg"),
        )
    )
