"""Queries that remove invalid and duplicate trips and report on the removed rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cabcarbon.frames import union_all, union_with_labels
from cabcarbon.operators import cleaning
from cabcarbon.operators.conform import standardize
from cabcarbon.plans import clean
from cabcarbon.plans.dataset import TripDataset
from cabcarbon.queries.shared_sql import TRIP_COLUMN_LIST, TRIP_LAYERS_SQL
from cabcarbon.schema import SERVICES
from cabcarbon.sources.warehouse import Warehouse

_RULE_STEPS_SQL = """
steps(step, rule) AS (VALUES
    (0, 'start'), (1, 'year_range'), (2, 'zero_passengers'), (3, 'nonpositive_distance'),
    (4, 'excess_distance'), (5, 'negative_duration'), (6, 'excess_duration'))
"""


def _for_each_service(
    dataset: TripDataset, build_report: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    reports = {s.name: build_report(standardize(dataset.raw(s), s)) for s in SERVICES}
    return union_with_labels("taxi_type", reports)


def _filter_by_rule(spark: SparkSession, data_dir: str, rule_name: str) -> DataFrame:
    rules = [rule for rule in cleaning.DEFAULT_RULES if rule.name == rule_name]
    return cleaning.clean_trips(TripDataset(spark, data_dir).all_rows(), rules)


def _filter_by_rule_sql(rule_name: str) -> str:
    return f"""{TRIP_LAYERS_SQL} SELECT * EXCLUDE (broken_rules, first_rule)
    FROM judged WHERE NOT contains(broken_rules, '{rule_name}')"""


def drop_out_of_range_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows with a timestamp outside the reporting years."""
    return _filter_by_rule(spark, data_dir, "year_range")


def drop_zero_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows whose passenger count is 0 or null."""
    return _filter_by_rule(spark, data_dir, "zero_passengers")


def drop_nonpositive_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows with a distance of 0 or less."""
    return _filter_by_rule(spark, data_dir, "nonpositive_distance")


def drop_excess_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows except those with a distance over 100 miles or NaN."""
    return _filter_by_rule(spark, data_dir, "excess_distance")


def drop_negative_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows whose dropoff time is before their pickup time."""
    return _filter_by_rule(spark, data_dir, "negative_duration")


def drop_excess_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows with a duration over 24 hours."""
    return _filter_by_rule(spark, data_dir, "excess_duration")


DROP_OUT_OF_RANGE_YEARS_SQL = _filter_by_rule_sql("year_range")
DROP_ZERO_PASSENGERS_SQL = _filter_by_rule_sql("zero_passengers")
DROP_NONPOSITIVE_DISTANCE_SQL = _filter_by_rule_sql("nonpositive_distance")
DROP_EXCESS_DISTANCE_SQL = _filter_by_rule_sql("excess_distance")
DROP_NEGATIVE_DURATION_SQL = _filter_by_rule_sql("negative_duration")
DROP_EXCESS_DURATION_SQL = _filter_by_rule_sql("excess_duration")


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows from both services that pass every cleaning rule, without writing them."""
    return cleaning.clean_trips(TripDataset(spark, data_dir).all_rows())


CLEAN_TRIPS_SQL = f"{TRIP_LAYERS_SQL} FROM clean"


def clean_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the clean stage and return the union of both clean tables."""
    dataset = TripDataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    clean.run_clean(
        warehouse, raw={service: dataset.raw(service) for service in SERVICES}
    )
    return union_all(standardize(warehouse.read(s.clean_table), s) for s in SERVICES)


CLEAN_RAW_TRIPS_SQL = (
    f"{TRIP_LAYERS_SQL} SELECT taxi_type, {TRIP_COLUMN_LIST} FROM clean"
)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each service's raw and clean tables and return their row counts."""
    dataset = TripDataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    tables = {s.raw_table: dataset.raw(s) for s in SERVICES}
    tables |= {s.clean_table: df for s, df in dataset.clean_tables().items()}
    return warehouse.row_counts(warehouse.replace_tables(tables))


TABLE_ROW_COUNTS_SQL = f"""{TRIP_LAYERS_SQL}
SELECT 'raw_' || lower(taxi_type) || '_all' AS table_name, count(source_month) AS n_rows
FROM services LEFT JOIN delivered USING (taxi_type) GROUP BY ALL
UNION ALL SELECT lower(taxi_type) || '_clean', count(source_month)
FROM services LEFT JOIN clean USING (taxi_type) GROUP BY ALL
"""


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed by each rule and the rows remaining after it, per service."""
    return _for_each_service(TripDataset(spark, data_dir), cleaning.cleaning_funnel)


CLEANING_FUNNEL_SQL = f"""{TRIP_LAYERS_SQL}, {_RULE_STEPS_SQL},
removals AS (
    SELECT taxi_type, coalesce(step, 7) AS gone_at FROM judged LEFT JOIN steps ON rule = first_rule
)
SELECT taxi_type, step, rule, count(*) FILTER (gone_at = step) AS n_removed,
    count(*) FILTER (gone_at > step) AS n_remaining
FROM (SELECT *, unnest(['YELLOW', 'GREEN']) AS taxi_type FROM steps)
LEFT JOIN removals USING (taxi_type) GROUP BY ALL
"""


def verify_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the six rules for each service, before and after cleaning."""

    def verify_raw_and_clean(raw_df: DataFrame) -> DataFrame:
        stages = {"raw": raw_df, "clean": cleaning.clean_trips(raw_df)}
        return union_with_labels(
            "stage", {k: cleaning.verify_clean(v) for k, v in stages.items()}
        )

    return _for_each_service(TripDataset(spark, data_dir), verify_raw_and_clean)


VERIFY_CLEAN_SQL = f"""{TRIP_LAYERS_SQL}, {_RULE_STEPS_SQL},
raw_counts AS (
    SELECT taxi_type, rule, count(*) FILTER (contains(broken_rules, rule)) AS n
    FROM (SELECT *, unnest(['YELLOW', 'GREEN']) AS taxi_type FROM steps WHERE step > 0)
    LEFT JOIN judged USING (taxi_type) GROUP BY ALL
)
SELECT taxi_type, 'raw' AS stage, rule, n AS n_violations,
    if(max(n) OVER (PARTITION BY taxi_type) = 0, 'CLEAN PASSED', 'CLEAN FAILED') AS status
FROM raw_counts
UNION ALL SELECT taxi_type, 'clean', rule, 0, 'CLEAN PASSED' FROM raw_counts
"""


def quarantine_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the quarantine table: rejected rows with source file and violated rules."""
    return clean.quarantine(
        Warehouse.scratch(spark), TripDataset(spark, data_dir).all_rows()
    )


QUARANTINE_REJECTED_TRIPS_SQL = f"""{TRIP_LAYERS_SQL}
SELECT * EXCLUDE (broken_rules), broken_rules FROM judged WHERE broken_rules <> ''
"""


def drop_duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return deduplicated rows with their earliest source month and occurrence count."""
    return clean.deduplicate(
        Warehouse.scratch(spark), TripDataset(spark, data_dir).all_rows()
    )


DROP_DUPLICATE_TRIPS_SQL = f"""{TRIP_LAYERS_SQL}
SELECT taxi_type, {TRIP_COLUMN_LIST}, min(source_month) AS source_month, count(*) AS n_copies
FROM delivered GROUP BY ALL
"""
