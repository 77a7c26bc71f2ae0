"""The analysis stage: read the enriched fact table, then write and log the summary metrics."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.functions.clock import in_months, month_start
from cabcarbon.functions.measures import weekday_label
from cabcarbon.operators.extremes import (
    LARGEST_TRIP_COLUMNS,
    WEEKDAY,
    avg_co2_by_bucket,
    bucket_extremes,
    hourly_totals,
    largest_co2_trip,
    summarize_extremes,
)
from cabcarbon.operators.facts import CALENDAR_COLUMNS, filter_pickup_window
from cabcarbon.operators.series import monthly_co2_pivot
from cabcarbon.period import DEFAULT_PERIOD, Period
from cabcarbon.plans.transform import ENRICHED_FACT, PARTITION_COLUMN
from cabcarbon.sources.warehouse import MissingTableError, Warehouse

log = logging.getLogger(__name__)

ANALYSIS_COLUMNS = (
    "taxi_type",
    "pickup_ts",
    "trip_distance",
    "avg_mph",
    "trip_co2_kgs",
    *CALENDAR_COLUMNS,
)

LARGEST_TABLE = "largest_trips"
HOURLY_TABLE = "hourly_co2_totals"
EXTREMES_TABLE = "bucket_extremes"
MONTHLY_TABLE = "monthly_co2_totals"
CHART_TABLE = "monthly_co2_chart"


def read_fact(
    spark: SparkSession, name: str = ENRICHED_FACT, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Read the analysis columns of a fact view or table for trips picked up within the period.

    The name is case-insensitive. A partitioned table is pruned to the period's partitions.
    """
    resolved_name = next(
        (n for n in (name, name.lower()) if spark.catalog.tableExists(n)), None
    )
    if resolved_name is None:
        raise MissingTableError(
            f"There is no table or view {name}; run the transform stage first"
        )
    fact = spark.table(resolved_name)
    if PARTITION_COLUMN in fact.columns:
        fact = fact.where(in_months(PARTITION_COLUMN, period.months()))
    return filter_pickup_window(fact, period).select(*ANALYSIS_COLUMNS)


def run_analysis(
    warehouse: Warehouse,
    period: Period = DEFAULT_PERIOD,
    fact_name: str = ENRICHED_FACT,
) -> DataFrame:
    """Write and log the analysis results, and return a summary with one row per service.

    The fact table is never modified and is scanned only twice: once for the largest trips and once
    for the hourly totals, from which all other results are derived.
    """
    fact = read_fact(warehouse.spark, fact_name, period)
    largest = largest_co2_trip(fact.select(*LARGEST_TRIP_COLUMNS))
    tables = warehouse.replace_tables(
        {LARGEST_TABLE: largest, HOURLY_TABLE: hourly_totals(fact)}
    )
    hourly = tables[HOURLY_TABLE]
    monthly = hourly.groupBy(
        "taxi_type", month_start("pickup_date").alias("month")
    ).agg(F.expr("sum(total_co2_kg) AS total_co2_kg"))
    tables |= warehouse.replace_tables(
        {
            EXTREMES_TABLE: bucket_extremes(avg_co2_by_bucket(hourly)),
            MONTHLY_TABLE: monthly,
            CHART_TABLE: monthly_co2_pivot(monthly),
        }
    )
    for line in format_answers(tables[LARGEST_TABLE], tables[EXTREMES_TABLE]):
        log.info(line)
    return summarize_extremes(tables[LARGEST_TABLE], tables[EXTREMES_TABLE])


def _format_number(column: str, decimals: int) -> Column:
    formatted = F.format_string(f"%.{decimals}f", column)
    return F.when(F.col(column).isNull(), "unknown").otherwise(formatted)


def format_answers(largest_trips: DataFrame, extremes: DataFrame) -> list[str]:
    """Format the results and their CO2 values as report lines, five per service."""
    trip_lines = largest_trips.select(
        F.format_string(
            "%s largest trip: %s kg CO2 over %s miles at %s mph, picked up %s",
            "taxi_type",
            _format_number("trip_co2_kgs", 3),
            _format_number("trip_distance", 2),
            _format_number("avg_mph", 2),
            F.col("pickup_ts").cast("string"),
        )
    )
    is_weekday = F.col("bucket_kind") == WEEKDAY.name
    max_label, min_label = (
        F.when(is_weekday, weekday_label(bucket)).otherwise(bucket.cast("string"))
        for bucket in (F.col("heavy"), F.col("light"))
    )
    bucket_lines = extremes.select(
        F.format_string(
            "%s mean CO2 per trip by %s: heaviest %s with %s kg, lightest %s with %s kg",
            "taxi_type",
            F.when(is_weekday, "weekday").otherwise(F.col("bucket_kind")),
            max_label,
            _format_number("heavy_avg_co2", 4),
            min_label,
            _format_number("light_avg_co2", 4),
        )
    )
    return sorted(line for (line,) in trip_lines.union(bucket_lines).collect())
