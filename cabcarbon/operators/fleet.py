"""CO2 estimates for alternative fleets and ride pooling, and the distribution of CO2 by trip."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.functions.clock import pickup_year, to_seconds
from cabcarbon.functions.measures import GRAMS_PER_KG, co2_kg
from cabcarbon.functions.numbers import magnitude_bucket
from cabcarbon.operators.factors import normalize_vehicles, parse_emission_rate
from cabcarbon.operators.facts import with_co2
from cabcarbon.operators.ordering import (
    MAX_SORTED_ROWS,
    with_banded_positions,
    with_positions,
)
from cabcarbon.operators.series import totals
from cabcarbon.schema import ROUTE_COLUMNS, SERVICE_NAMES


def co2_per_passenger(trips: DataFrame) -> DataFrame:
    """Compute CO2 per passenger mile and the solo-ride share of miles, by service and year."""
    return (
        trips.where("passenger_count > 0")
        .groupBy("taxi_type", pickup_year())
        .agg(
            F.expr("count(*) AS n_trips"),
            F.expr("sum(passenger_count * trip_distance) AS passenger_miles"),
            F.expr("sum(trip_co2_kgs) AS total_co2_kg"),
            F.expr(
                f"{GRAMS_PER_KG} * sum(trip_co2_kgs) / sum(passenger_count * trip_distance)"
                " AS grams_per_passenger_mile"
            ),
            F.expr(
                "sum(if(passenger_count = 1, trip_distance, 0)) / sum(trip_distance) AS solo_share"
            ),
        )
    )


def fleet_scenarios(trips: DataFrame, vehicles: DataFrame) -> DataFrame:
    """For each vehicle type, estimate each service's yearly CO2 if it drove all the miles."""
    scenarios = (
        vehicles.select(
            F.expr("lower(trim(vehicle_type)) AS scenario"),
            parse_emission_rate().alias("rate"),
        )
        .where("scenario != '' AND rate IS NOT NULL")
        .groupBy("scenario")
        .agg(F.expr("avg(rate) AS rate"))
        .withColumn("taxi_type", F.explode(F.lit(list(SERVICE_NAMES))))
    )
    yearly = totals(trips, "taxi_type", pickup_year())
    return yearly.join(scenarios, "taxi_type").select(
        "taxi_type",
        "pickup_year",
        "scenario",
        F.col("total_co2_kg").alias("baseline_co2_kg"),
        co2_kg(F.col("total_miles"), F.col("rate")).alias("scenario_co2_kg"),
    )


def restate_by_model_year(trips: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Compute yearly CO2 with the flat emission factor and with the model-year factor in effect.

    Each model year is effective until the next one. The oldest also applies to all earlier years.
    """
    model_year_window = Window.partitionBy("service").orderBy("model_year")
    model_year_rates = (
        normalize_vehicles(vehicles, "vehicle_year_avg")
        .where("vehicle_year_avg IS NOT NULL")
        .groupBy(
            F.expr("upper(taxi_type) AS service"),
            F.expr("vehicle_year_avg AS model_year"),
        )
        .agg(F.expr("avg(co2_grams_per_mile) AS rate"))
        .withColumns(
            {
                "oldest": F.row_number().over(model_year_window) == 1,
                "until": F.lead("model_year").over(model_year_window),
            }
        )
    )
    join_condition = F.expr(
        "service = taxi_type AND (oldest OR model_year <= pickup_year)"
        " AND (until IS NULL OR pickup_year < until)"
    )
    yearly = totals(trips, "taxi_type", pickup_year())
    return yearly.join(model_year_rates, join_condition, "left").select(
        "taxi_type",
        "pickup_year",
        "model_year",
        F.col("total_co2_kg").alias("flat_co2_kg"),
        co2_kg(F.col("total_miles"), F.col("rate")).alias("restated_co2_kg"),
    )


def co2_concentration(trips: DataFrame) -> DataFrame:
    """Compute each service's cumulative CO2 share by trip percentile, highest emitters first.

    Trips with equal CO2 are aggregated into one range of positions, which is then split across the
    percentiles it overlaps. This gives exact positions without ranking individual trips.
    """
    co2 = F.col("trip_co2_kgs")
    value_counts = trips.groupBy("taxi_type", co2).agg(F.expr("count(*) AS n_trips"))
    position_ranges = with_banded_positions(
        value_counts, ["taxi_type"], magnitude_bucket(-co2, 1_024), [co2.desc()]
    )
    percentiles = (
        position_ranges.selectExpr(
            "*",
            "explode(sequence((100 * (n_before + 1) - 1) div n_group + 1,"
            " (100 * (n_before + n_trips) - 1) div n_group + 1)) AS percent",
        )
        .withColumn(
            "n_trips",
            F.expr(
                "least(n_before + n_trips, percent * n_group div 100)"
                " - greatest(n_before, (percent - 1) * n_group div 100)"
            ),
        )
        .groupBy("taxi_type", F.expr("CAST(percent AS int) AS top_percent"))
        .agg(
            F.expr("sum(n_trips) AS n_trips"),
            F.expr("sum(n_trips * trip_co2_kgs) AS co2_kg"),
        )
        .where("n_trips > 0")
    )
    service_window = Window.partitionBy("taxi_type")
    total = F.sum("co2_kg")
    return percentiles.withColumn(
        "cumulative_share",
        F.try_divide(
            total.over(service_window.orderBy("top_percent")),
            total.over(service_window),
        ),
    )


def ride_pooling_savings(
    trips: DataFrame,
    factors: DataFrame,
    seats: int = 4,
    slot_seconds: int = 900,
    max_sorted_rows: int = MAX_SORTED_ROWS,
) -> DataFrame:
    """Compare the CO2 of solo rides with the CO2 of pooling them by route and time slot.

    Rides are assigned to cabs by descending distance, and each cab emits the CO2 of its longest
    ride. The number of cabs a row adds can therefore be derived from the count of preceding rides.
    """
    pool_keys = ["slot", *ROUTE_COLUMNS, "taxi_type"]
    miles = F.col("trip_distance")
    solo_trips = (
        trips.where("passenger_count = 1")
        .dropna(subset=[*ROUTE_COLUMNS, "trip_distance"])
        .withColumn("slot", F.floor(to_seconds(F.col("pickup_ts")) / slot_seconds))
        .select(
            "taxi_type",
            pickup_year(),
            *ROUTE_COLUMNS,
            "slot",
            miles,
            F.expr("1L AS n_trips"),
        )
    )
    band = magnitude_bucket(-miles, 1_024)
    pooled_trips = with_positions(
        solo_trips, pool_keys, band, [miles.desc()], max_sorted_rows
    ).withColumn(
        "n_cabs",
        F.expr(f"ceil((n_before + n_trips) / {seats}) - ceil(n_before / {seats})"),
    )
    return (
        with_co2(pooled_trips, factors)
        .groupBy("taxi_type", "pickup_year")
        .agg(
            F.expr("sum(n_trips) AS n_solo_trips"),
            F.expr("sum(n_cabs) AS n_cabs"),
            F.expr("sum(n_trips * trip_co2_kgs) AS solo_co2_kg"),
            F.expr("sum(n_cabs * trip_co2_kgs) AS pooled_co2_kg"),
        )
    )
