"""CO2 breakdowns and what-if scenarios for fleet mix, ride pooling and duplicate records."""

from pyspark.sql import DataFrame, SparkSession

from cabcarbon.operators import duplicates, empty_miles, fleet, shifts
from cabcarbon.plans.dataset import TripDataset
from cabcarbon.queries.shared_sql import TRIP_COLUMN_LIST, TRIP_LAYERS_SQL


def co2_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each service's cumulative CO2 share from its top 1%, 2%, etc. of trips by CO2."""
    return fleet.co2_concentration(TripDataset(spark, data_dir).measured_trips())


CO2_CONCENTRATION_SQL = f"""{TRIP_LAYERS_SQL},
placed AS (
    SELECT taxi_type, trip_co2_kgs, count(*) OVER (PARTITION BY taxi_type) AS n,
        row_number() OVER (PARTITION BY taxi_type ORDER BY trip_co2_kgs DESC) AS place
    FROM measured
),
slices AS (
    SELECT taxi_type, ((100 * place + n - 1) // n)::INT AS top_percent, count(*) AS n_trips,
        sum(trip_co2_kgs) AS co2_kg
    FROM placed GROUP BY ALL
)
SELECT *, sum(co2_kg) OVER (PARTITION BY taxi_type ORDER BY top_percent)
    / nullif(sum(co2_kg) OVER (PARTITION BY taxi_type), 0) AS cumulative_share
FROM slices
"""


def co2_per_passenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CO2 per passenger mile and the solo-ride share of miles by service and year."""
    return fleet.co2_per_passenger(TripDataset(spark, data_dir).measured_trips())


CO2_PER_PASSENGER_SQL = f"""{TRIP_LAYERS_SQL}
SELECT taxi_type, pickup_year, count(*) AS n_trips,
    sum(passenger_count * trip_distance) AS passenger_miles, sum(trip_co2_kgs) AS total_co2_kg,
    1000 * total_co2_kg / passenger_miles AS grams_per_passenger_mile,
    coalesce(sum(trip_distance) FILTER (passenger_count = 1), 0) / sum(trip_distance) AS solo_share
FROM measured WHERE passenger_count > 0 GROUP BY taxi_type, pickup_year
"""

_YEARLY_TOTALS_SQL = """
yearly AS (
    SELECT taxi_type, pickup_year, sum(trip_distance) AS miles, sum(trip_co2_kgs) AS co2
    FROM measured GROUP BY ALL
)"""


def fleet_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each service's yearly CO2 per vehicle type, assuming that type drove all miles."""
    dataset = TripDataset(spark, data_dir)
    return fleet.fleet_scenarios(dataset.measured_trips(), dataset.vehicles())


FLEET_SCENARIOS_SQL = f"""{TRIP_LAYERS_SQL}, {_YEARLY_TOTALS_SQL},
kinds AS (SELECT lower(trim(vehicle_type, ' ')) AS name, avg(rate) AS rate FROM vehicles GROUP BY 1)
SELECT taxi_type, pickup_year, name AS scenario, co2 AS baseline_co2_kg,
    miles * rate / 1000 AS scenario_co2_kg
FROM yearly JOIN (SELECT *, unnest(['YELLOW', 'GREEN']) AS taxi_type FROM kinds) USING (taxi_type)
WHERE name <> ''
"""


def restate_by_model_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yearly CO2 at the flat factor and at the latest model-year factor as of each year."""
    dataset = TripDataset(spark, data_dir)
    return fleet.restate_by_model_year(dataset.measured_trips(), dataset.vehicles())


RESTATE_BY_MODEL_YEAR_SQL = f"""{TRIP_LAYERS_SQL}, {_YEARLY_TOTALS_SQL},
dated AS (
    SELECT taxi_type, vehicle_year_avg AS model_year, avg(rate) AS rate
    FROM vehicles WHERE vehicle_year_avg IS NOT NULL GROUP BY ALL
)
SELECT DISTINCT ON (taxi_type, pickup_year) taxi_type, pickup_year, model_year,
    co2 AS flat_co2_kg, miles * rate / 1000 AS restated_co2_kg
FROM yearly LEFT JOIN dated USING (taxi_type)
ORDER BY model_year > pickup_year, abs(model_year::BIGINT - pickup_year)
"""


def ride_pooling_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate CO2 saved by pooling solo riders, four per cab, by route and 15-minute window."""
    dataset = TripDataset(spark, data_dir)
    return fleet.ride_pooling_savings(dataset.trips(), dataset.rates())


RIDE_POOLING_SAVINGS_SQL = f"""{TRIP_LAYERS_SQL},
riders AS (
    SELECT *, row_number() OVER (
        PARTITION BY taxi_type, pulocationid, dolocationid, time_bucket('15 minutes', pickup_ts)
        ORDER BY trip_distance DESC) % 4 = 1 AS opens_cab
    FROM measured
    WHERE passenger_count = 1 AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
)
SELECT taxi_type, pickup_year, count(*) AS n_solo_trips, count(*) FILTER (opens_cab) AS n_cabs,
    sum(trip_co2_kgs) AS solo_co2_kg, sum(trip_co2_kgs) FILTER (opens_cab) AS pooled_co2_kg
FROM riders GROUP BY ALL
"""


def duplicate_co2_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yearly CO2 totals before and after deduplicating trips."""
    dataset = TripDataset(spark, data_dir)
    return duplicates.duplicate_co2_impact(dataset.trips(), dataset.rates())


DUPLICATE_CO2_IMPACT_SQL = f"""{TRIP_LAYERS_SQL}
SELECT taxi_type, pickup_year, count(*) AS n_trips, count(*) FILTER (nth = 1) AS n_distinct,
    sum(trip_co2_kgs) AS total_co2_kg, sum(trip_co2_kgs) FILTER (nth = 1) AS distinct_co2_kg
FROM (SELECT *, row_number() OVER (PARTITION BY taxi_type, {TRIP_COLUMN_LIST}) AS nth FROM enriched)
GROUP BY ALL
"""


def voided_trip_co2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match fare reversals to the trips they void and sum the double-counted CO2."""
    dataset = TripDataset(spark, data_dir)
    return duplicates.summarize_voided_trip_co2(
        dataset.trips().where("trip_distance IS NOT NULL"), dataset.rates()
    )


VOIDED_TRIP_CO2_SQL = f"""{TRIP_LAYERS_SQL},
numbered AS (
    SELECT *, (taxi_type, vendorid, pickup_ts, dropoff_ts, pulocationid, dolocationid,
        trip_distance)::VARCHAR AS ride, row_number() OVER (PARTITION BY ride, total_amount) AS nth
    FROM measured
)
SELECT r.taxi_type, r.pickup_year, count(*) AS n_reversals, count(t.nth) AS n_paired,
    sum(if(t.nth IS NULL, 0, r.trip_co2_kgs)) AS double_counted_co2_kg
FROM (FROM numbered WHERE total_amount < 0) AS r
LEFT JOIN numbered AS t ON t.ride = r.ride AND t.total_amount = -r.total_amount AND t.nth = r.nth
GROUP BY ALL
"""


def empty_mile_co2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vehicle shift counts and empty-mile (deadhead) CO2 by service and year."""
    trips = TripDataset(spark, data_dir).measured_trips()
    return empty_miles.empty_mile_co2(trips, empty_miles.match_empty_legs(trips))


def vehicle_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours, fares, miles and CO2 for each shift counted in ``empty_mile_co2``."""
    trips = shifts.assign_trip_ids(TripDataset(spark, data_dir).measured_trips())
    return shifts.vehicle_shifts(
        trips, shifts.link_trips(trips, empty_miles.match_empty_legs(trips))
    )
