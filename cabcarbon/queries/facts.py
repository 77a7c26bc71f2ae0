"""Queries for the trip facts and their intermediate transformations."""

from pyspark.sql import DataFrame, SparkSession

from cabcarbon.frames import union_all
from cabcarbon.operators import facts
from cabcarbon.operators.facts import (
    CALENDAR_COLUMNS,
    ENRICHED_COLUMNS,
    FACT_COLUMNS,
    with_timing,
)
from cabcarbon.period import Period
from cabcarbon.plans import transform
from cabcarbon.plans.analyze import ANALYSIS_COLUMNS, read_fact
from cabcarbon.plans.dataset import TripDataset
from cabcarbon.queries.shared_sql import TRIP_LAYERS_SQL
from cabcarbon.sources.warehouse import Warehouse

LATEST_YEAR = Period.of_years(2024, 2024)


def _select_sql(layer: str, *columns: str) -> str:
    return f"{TRIP_LAYERS_SQL} SELECT {', '.join(columns)} FROM {layer}"


def _stage_all_services(dataset: TripDataset) -> list[DataFrame]:
    return [
        facts.stage_trips(df, service) for service, df in dataset.clean_tables().items()
    ]


def stage_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both services' clean rows in a common schema, including rows with a null pickup."""
    return union_all(_stage_all_services(TripDataset(spark, data_dir)))


STAGE_TRIPS_SQL = _select_sql("clean", *facts.STAGED_COLUMNS)


def filter_pickup_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows, valid or not, with a pickup time in the reporting period."""
    return facts.filter_pickup_window(TripDataset(spark, data_dir).all_rows())


FILTER_PICKUP_WINDOW_SQL = _select_sql(
    "delivered WHERE year(pickup_ts) BETWEEN 2015 AND 2024", "*"
)


def union_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip fact without publishing a view."""
    return facts.union_trips(*_stage_all_services(TripDataset(spark, data_dir)))


def build_trip_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging views and the trip fact, and return the fact."""
    views = transform.publish_trip_fact(TripDataset(spark, data_dir).clean_tables())
    return views[transform.TRIP_FACT]


def materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the trip fact and return the stored table."""
    return Warehouse.scratch(spark).replace_table(
        transform.TRIP_FACT, union_trips(spark, data_dir)
    )


UNION_TRIPS_SQL = BUILD_TRIP_FACT_SQL = MATERIALIZE_SQL = _select_sql(
    "trips", *FACT_COLUMNS
)


def join_emission_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trip to its service's emission factor, in grams of CO2 per mile."""
    return (
        TripDataset(spark, data_dir)
        .rated_trips()
        .select(*FACT_COLUMNS, "co2_grams_per_mile")
    )


JOIN_EMISSION_FACTORS_SQL = _select_sql(
    "enriched", *FACT_COLUMNS, "factor AS co2_grams_per_mile"
)


def trip_co2_kgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip with its CO2 emissions in kilograms."""
    return (
        TripDataset(spark, data_dir).rated_trips().select(*FACT_COLUMNS, "trip_co2_kgs")
    )


TRIP_CO2_KGS_SQL = _select_sql("enriched", *FACT_COLUMNS, "trip_co2_kgs")


def trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip with its duration in seconds, minutes and hours."""
    return with_timing(TripDataset(spark, data_dir).trips()).select(
        *FACT_COLUMNS, "trip_seconds", "trip_duration_minutes", "trip_duration_hours"
    )


TRIP_DURATION_SQL = _select_sql(
    "trips",
    *FACT_COLUMNS,
    "seconds AS trip_seconds, trip_duration_minutes, trip_duration_hours",
)


def avg_mph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip with its average speed in miles per hour."""
    return with_timing(TripDataset(spark, data_dir).trips()).select(
        *FACT_COLUMNS, "avg_mph"
    )


AVG_MPH_SQL = _select_sql("trips", *FACT_COLUMNS, "avg_mph")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip with its pickup hour, weekday, ISO week and month."""
    trips_df = with_timing(TripDataset(spark, data_dir).trips())
    return trips_df.select(*FACT_COLUMNS, *CALENDAR_COLUMNS)


CALENDAR_FEATURES_SQL = _select_sql("trips", *FACT_COLUMNS, *CALENDAR_COLUMNS)


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched fact without publishing a view."""
    dataset = TripDataset(spark, data_dir)
    return facts.enrich_trips(dataset.trips(), dataset.rates())


def build_enriched_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the enriched fact and its upstream views, and return the fact."""
    dataset = TripDataset(spark, data_dir)
    return transform.publish_views(dataset.clean_tables(), dataset.rates())[
        transform.ENRICHED_FACT
    ]


ENRICH_TRIPS_SQL = BUILD_ENRICHED_FACT_SQL = _select_sql("enriched", *ENRICHED_COLUMNS)


def audit_taxi_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the audit table: trip count and year range per service, most trips first."""
    audit_df = facts.audit_taxi_types(TripDataset(spark, data_dir).trips())
    stored_df = Warehouse.scratch(spark).replace_table(transform.AUDIT_TABLE, audit_df)
    return stored_df.orderBy("n_trips", "taxi_type", ascending=[False, True])


AUDIT_TAXI_TYPES_SQL = f"""{TRIP_LAYERS_SQL}
SELECT taxi_type, count(*) AS n_trips,
    make_date(min(pickup_year), 1, 1)::TIMESTAMP AS first_year_seen,
    make_date(max(pickup_year), 1, 1)::TIMESTAMP AS last_year_seen
FROM trips GROUP BY ALL
"""


def sample_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a sample of up to 1,000 enriched trips from the period's first day."""
    sample_df = facts.sample_day(enrich_trips(spark, data_dir))
    return Warehouse.scratch(spark).replace_table(transform.SAMPLE_TABLE, sample_df)


def build_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four views and two tables of the transform stage and return their row counts."""
    dataset = TripDataset(spark, data_dir)
    views = transform.publish_views(dataset.clean_tables(), dataset.rates())
    return transform.build_models(Warehouse.scratch(spark), views)


BUILD_ALL_MODELS_SQL = f"""{TRIP_LAYERS_SQL}
SELECT 'stg_' || lower(taxi_type) AS model_name, 'view' AS kind, count(source_month) AS n_rows
FROM services LEFT JOIN clean USING (taxi_type) GROUP BY ALL
UNION ALL SELECT 'fct_trips', 'view', count(*) FROM trips
UNION ALL SELECT 'fct_trips_enriched', 'view', count(*) FROM enriched
UNION ALL SELECT 'fct_trips_enriched_sample', 'table', least(count(*), 1000)
    FROM enriched WHERE pickup_ts::DATE = '2015-01-01'
UNION ALL SELECT 'distinct_taxi_types', 'table', count(DISTINCT taxi_type) FROM trips
"""


def scan_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the enriched fact, then read it by name for the full reporting period."""
    build_enriched_fact(spark, data_dir)
    return read_fact(spark)


SCAN_FACT_TABLE_SQL = _select_sql("enriched", *ANALYSIS_COLUMNS)


def scan_fact_window(
    spark: SparkSession,
    data_dir: str,
    table: str = transform.ENRICHED_FACT,
    period: Period = LATEST_YEAR,
) -> DataFrame:
    """Write the full enriched fact table, then read back only the partitions in ``period``."""
    enriched_df = enrich_trips(spark, data_dir)
    full_name = transform.store_enriched_fact(
        Warehouse.scratch(spark), enriched_df, table.lower()
    )
    return read_fact(spark, full_name, period)


SCAN_FACT_WINDOW_SQL = _select_sql(
    "enriched WHERE pickup_year = 2024", *ANALYSIS_COLUMNS
)
