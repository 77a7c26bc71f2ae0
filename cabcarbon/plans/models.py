"""SQL for the persistent views. The catalog stores views as text, so DataFrames cannot be used.

The logic mirrors :mod:`cabcarbon.operators.facts`, and a test checks that the two agree.
"""

from cabcarbon.operators.facts import FACT_COLUMNS
from cabcarbon.period import Period
from cabcarbon.plans.load import LOOKUP_TABLE
from cabcarbon.schema import SERVICES, Service

TRIP_FACT = "fct_trips"
ENRICHED_FACT = "fct_trips_enriched"

_COLUMNS = ", ".join(FACT_COLUMNS)
_EPOCH_SECONDS_SQL = "CAST({} - TIMESTAMP_NTZ '0001-01-01 00:00:00' AS bigint)"


def view_definitions(period: Period) -> dict[str, str]:
    """Return each view's SQL in dependency order. ``{name}`` is a warehouse table placeholder."""
    union_sql = " UNION ALL ".join(
        f"SELECT {_COLUMNS} FROM {{{s.staging_view}}}" for s in SERVICES
    )
    return {service.staging_view: _staging_sql(service) for service in SERVICES} | {
        TRIP_FACT: f"SELECT {_COLUMNS} FROM ({union_sql}) WHERE {period.contains('pickup_ts')}",
        ENRICHED_FACT: _enriched_fact_sql(),
    }


def _staging_sql(service: Service) -> str:
    return f"""
        SELECT {service.pickup} AS pickup_ts, {service.dropoff} AS dropoff_ts, trip_distance,
            passenger_count, '{service.name}' AS taxi_type
        FROM {{{service.clean_table}}}"""


def _enriched_fact_sql() -> str:
    start, stop = (
        _EPOCH_SECONDS_SQL.format(column) for column in ("pickup_ts", "dropoff_ts")
    )
    services = ", ".join(f"'{service.name}'" for service in SERVICES)
    return f"""
        WITH trips AS (SELECT *, greatest({stop} - {start}, 0) AS seconds FROM {{{TRIP_FACT}}}),
        factors AS (
            SELECT upper(taxi_type) AS service, avg(co2_grams_per_mile) AS factor
            FROM {{{LOOKUP_TABLE}}} WHERE upper(taxi_type) IN ({services}) GROUP BY ALL
        )
        SELECT /*+ BROADCAST(factors) */ {_COLUMNS},
            seconds / 60D AS trip_duration_minutes,
            seconds / 3600D AS trip_duration_hours,
            if(seconds > 0, trip_distance / (seconds / 3600D), 0D) AS avg_mph,
            trip_distance * factor / 1000D AS trip_co2_kgs,
            bigint(hour(pickup_ts)) AS hour_of_day,
            bigint(dayofweek(pickup_ts) - 1) AS day_of_week,
            bigint(weekofyear(pickup_ts)) AS week_of_year,
            bigint(month(pickup_ts)) AS month_of_year
        FROM trips JOIN factors ON taxi_type = service"""
