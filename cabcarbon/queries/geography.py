"""Geographic CO2 queries by zone, borough, route and zone network."""

from pyspark.sql import DataFrame, SparkSession

from cabcarbon.operators import flow_rank, network, zones
from cabcarbon.plans.dataset import TripDataset
from cabcarbon.queries.shared_sql import TRIP_LAYERS_SQL


def zone_co2_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate CO2 by service, year and pickup zone, with each zone's name and share."""
    dataset = TripDataset(spark, data_dir)
    return zones.zone_co2_totals(dataset.measured_trips(), dataset.zones())


ZONE_CO2_TOTALS_SQL = f"""{TRIP_LAYERS_SQL}
SELECT *, total_co2_kg / nullif(sum(total_co2_kg) OVER (PARTITION BY taxi_type, pickup_year), 0)
    AS co2_share
FROM (
    SELECT taxi_type, pickup_year, pulocationid, borough, zone_name, count(*) AS n_trips,
        sum(trip_co2_kgs) AS total_co2_kg
    FROM measured LEFT JOIN taxi_zones ON locationid = pulocationid GROUP BY ALL)
"""


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, miles and CO2 by service and origin-destination borough pair."""
    dataset = TripDataset(spark, data_dir)
    return zones.borough_flows(dataset.measured_trips(), dataset.zones())


BOROUGH_FLOW_MATRIX_SQL = f"""{TRIP_LAYERS_SQL}
SELECT taxi_type, coalesce(a.borough, 'Unknown') AS from_borough,
    coalesce(b.borough, 'Unknown') AS to_borough, count(*) AS n_trips,
    sum(trip_distance) AS total_miles, sum(trip_co2_kgs) AS total_co2_kg
FROM measured LEFT JOIN taxi_zones AS a ON a.locationid = pulocationid
LEFT JOIN taxi_zones AS b ON b.locationid = dolocationid GROUP BY ALL
"""


def top_routes_by_co2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 routes by total CO2 for each service and year."""
    return zones.top_routes_by_co2(TripDataset(spark, data_dir).measured_trips())


TOP_ROUTES_BY_CO2_SQL = f"""{TRIP_LAYERS_SQL}
SELECT taxi_type, pickup_year,
    row_number() OVER (PARTITION BY taxi_type, pickup_year
        ORDER BY round(round(fsum(trip_co2_kgs), 9), 6) DESC, pulocationid, dolocationid
    )::INT AS co2_rank,
    pulocationid, dolocationid, count(*) AS n_trips, fsum(trip_co2_kgs) AS total_co2_kg
FROM measured WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY taxi_type, pickup_year, pulocationid, dolocationid QUALIFY co2_rank <= 20
"""


def route_distance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid trips whose distance is far above the median for their route."""
    return zones.route_distance_outliers(TripDataset(spark, data_dir).measured_trips())


ROUTE_DISTANCE_OUTLIERS_SQL = f"""{TRIP_LAYERS_SQL},
usual AS (
    SELECT pulocationid, dolocationid, median(trip_distance) AS median_miles
    FROM measured GROUP BY ALL HAVING count(*) >= 10
)
SELECT taxi_type, pickup_ts, pulocationid, dolocationid, trip_distance, median_miles,
    (trip_distance - median_miles) * factor / 1000 AS excess_co2_kg
FROM measured JOIN usual USING (pulocationid, dolocationid)
WHERE trip_distance - 3 * median_miles > 0.001
"""


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones for charger placement using a random walk over the observed trip flows."""
    return flow_rank.zone_flow_rank(TripDataset(spark, data_dir).trips())


def zone_mileage_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path miles between all zone pairs, including those with no direct trips."""
    return network.zone_mileage_chart(TripDataset(spark, data_dir).trips())


def zone_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into catchments linked by top destination, with total CO2 per catchment."""
    return network.zone_catchments(TripDataset(spark, data_dir).measured_trips())


ZONE_CATCHMENTS_SQL = f"""{TRIP_LAYERS_SQL},
flows AS (
    SELECT pulocationid AS a, dolocationid AS b, count(*) AS n
    FROM measured WHERE pulocationid <> dolocationid GROUP BY ALL
),
ties AS (
    SELECT unnest([a, b]) AS here, unnest([b, a]) AS there
    FROM (SELECT DISTINCT ON (a) a, b FROM flows ORDER BY n DESC, b)
),
reached(locationid, other) AS (
    SELECT unnest([a, b]), unnest([a, b]) FROM flows
    UNION SELECT locationid, there FROM reached JOIN ties ON here = other
),
members AS (SELECT locationid, min(other) AS catchment_id FROM reached GROUP BY ALL),
emitted AS (SELECT pulocationid AS locationid, sum(trip_co2_kgs) AS co2 FROM measured GROUP BY ALL)
SELECT locationid, catchment_id, count(*) OVER (PARTITION BY catchment_id) AS n_zones,
    coalesce(sum(co2) OVER (PARTITION BY catchment_id), 0) AS catchment_co2_kg
FROM members LEFT JOIN emitted USING (locationid)
"""
