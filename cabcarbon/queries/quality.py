"""Data quality checks on the models and profiling of the raw source files."""

from pyspark.sql import DataFrame, SparkSession

from cabcarbon.operators import quality
from cabcarbon.operators.factors import emission_factors
from cabcarbon.plans import transform
from cabcarbon.plans.dataset import TripDataset
from cabcarbon.plans.load import LOOKUP_TABLE
from cabcarbon.queries.shared_sql import TRIP_COLUMN_LIST, TRIP_LAYERS_SQL
from cabcarbon.schema import TRIP_COLUMNS


def run_model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 27 declared tests on the staging views, enriched fact and lookup table."""
    dataset = TripDataset(spark, data_dir)
    models = transform.publish_views(dataset.clean_tables(), dataset.rates())
    return transform.check_models(
        models | {LOOKUP_TABLE: emission_factors(dataset.vehicles())}
    )


RUN_MODEL_TESTS_SQL = f"""{TRIP_LAYERS_SQL},
staged_nulls AS (
    SELECT 'stg_' || lower(taxi_type) AS model_name, 0 AS taxi_type,
        count(source_month) - count(COLUMNS('_ts$|trip_distance|passenger_count'))
    FROM services LEFT JOIN clean USING (taxi_type) GROUP BY 1
),
fact_nulls AS (
    SELECT 'fct_trips_enriched' AS model_name, count(*) - count(COLUMNS(*)) FROM (
        SELECT taxi_type, pickup_ts, dropoff_ts, trip_distance, passenger_count, avg_mph,
            trip_duration_minutes, trip_co2_kgs, COLUMNS('_of_') FROM enriched)
),
outcomes(model_name, column_name, n_failures, test_name) AS (
    SELECT *, 'not_null' FROM (UNPIVOT staged_nulls ON * EXCLUDE (model_name))
    UNION ALL SELECT *, 'not_null' FROM (UNPIVOT fact_nulls ON * EXCLUDE (model_name))
    UNION ALL SELECT 'vehicle_emissions', unnest(['taxi_type', 'co2_grams_per_mile']), 0, 'not_null'
    UNION ALL SELECT unnest(['stg_yellow', 'stg_green', 'fct_trips_enriched']), 'taxi_type', 0,
        'accepted_values'
)
SELECT model_name, column_name, test_name, n_failures, n_failures = 0 AS passed FROM outcomes
"""


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the valid trips for nulls in each trip column."""
    trips = TripDataset(spark, data_dir).trips()
    return quality.run_checks(trips, quality.not_null(*TRIP_COLUMNS)).drop("test_name")


CHECK_NOT_NULL_SQL = f"""{TRIP_LAYERS_SQL},
nulls AS (SELECT count(*) - count(COLUMNS(*)) FROM (SELECT {TRIP_COLUMN_LIST} FROM trips))
SELECT *, n_failures = 0 AS passed
FROM (UNPIVOT nulls ON COLUMNS(*) INTO NAME column_name VALUE n_failures)
"""


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the undocumented codes that remain after cleaning, across all services."""
    return quality.find_invalid_values(TripDataset(spark, data_dir).trips(), by=())


def check_accepted_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each undocumented code in the raw rows, per service."""
    return quality.find_invalid_values(TripDataset(spark, data_dir).all_rows())


def _invalid_codes_sql(cte_name: str) -> str:
    return f"""(
    SELECT taxi_type, 'store_and_fwd_flag' AS column_name, store_and_fwd_flag AS bad_value
    FROM {cte_name} WHERE store_and_fwd_flag NOT IN ('Y', 'N')
    UNION ALL SELECT taxi_type, 'ratecodeid', ratecodeid::VARCHAR
    FROM {cte_name} WHERE ratecodeid NOT BETWEEN 1 AND 6
    UNION ALL SELECT taxi_type, 'payment_type', payment_type::VARCHAR
    FROM {cte_name} WHERE payment_type NOT BETWEEN 1 AND 6)"""


CHECK_ACCEPTED_VALUES_SQL = f"""{TRIP_LAYERS_SQL}
SELECT column_name, bad_value, count(*) AS n_rows FROM {_invalid_codes_sql('trips')} GROUP BY ALL
"""
CHECK_ACCEPTED_CODES_SQL = f"""{TRIP_LAYERS_SQL}
SELECT *, count(*) AS n_rows FROM {_invalid_codes_sql('delivered')} GROUP BY ALL
"""


def stray_pickup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each monthly file whose pickup falls outside the file's month."""
    return quality.audit_pickup_months(TripDataset(spark, data_dir).all_rows())


STRAY_PICKUP_AUDIT_SQL = f"""{TRIP_LAYERS_SQL}
SELECT taxi_type, source_month, count(*) AS n_rows,
    count(*) FILTER (pickup_ts IS NULL) AS n_no_pickup,
    count(*) FILTER (NOT in_period) AS n_out_of_period,
    count(*) FILTER (in_period AND late > 0) AS n_earlier,
    count(*) FILTER (in_period AND late = 0) AS n_in_month,
    count(*) FILTER (in_period AND late < 0) AS n_later,
    max(late::INT) FILTER (in_period AND late > 0) AS max_months_late
FROM (SELECT *, year(pickup_ts) BETWEEN 2015 AND 2024 AS in_period,
    date_diff('month', pickup_ts, source_month) AS late FROM delivered)
GROUP BY ALL
"""


def null_profile_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per trip column in each monthly file."""
    return quality.null_profile(TripDataset(spark, data_dir).all_rows())


NULL_PROFILE_BY_FILE_SQL = f"""{TRIP_LAYERS_SQL},
filled AS (
    SELECT taxi_type, source_month, count(*) AS n_rows,
        count(COLUMNS(* EXCLUDE (taxi_type, source_month)))
    FROM delivered GROUP BY taxi_type, source_month
)
SELECT taxi_type, source_month, name AS column_name, n_rows, n_rows - value AS n_null,
    value = 0 AS all_null
FROM (UNPIVOT filled ON {TRIP_COLUMN_LIST})
"""
