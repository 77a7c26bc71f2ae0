"""Summary report queries: top trips by CO2, highest and lowest time buckets, and monthly totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.functions import measures
from cabcarbon.operators import extremes, series
from cabcarbon.operators.extremes import (
    HOUR,
    MONTH,
    WEEK,
    WEEKDAY,
    BucketKind,
    hourly_totals,
)
from cabcarbon.operators.facts import FACT_COLUMNS, with_timing
from cabcarbon.plans.analyze import run_analysis
from cabcarbon.plans.dataset import TripDataset
from cabcarbon.plans.transform import publish_views
from cabcarbon.queries.shared_sql import TRIP_LAYERS_SQL
from cabcarbon.sources.warehouse import Warehouse

_REPORT_LAYERS_SQL = f"""{TRIP_LAYERS_SQL},
largest AS (
    SELECT DISTINCT ON (taxi_type) taxi_type, pickup_ts, trip_distance, avg_mph, trip_co2_kgs
    FROM enriched ORDER BY trip_co2_kgs DESC, pickup_ts, dropoff_ts NULLS FIRST
),
bucketed AS (
    SELECT taxi_type, pickup_year, trip_co2_kgs,
        unnest(['hour', 'dow', 'week', 'month']) AS bucket_kind,
        unnest([hour_of_day, day_of_week, week_of_year, month_of_year]) AS bucket
    FROM enriched
),
means AS (
    SELECT taxi_type, bucket_kind, bucket, favg(trip_co2_kgs) AS avg_co2,
        round(round(avg_co2, 12), 9) AS compared
    FROM bucketed GROUP BY taxi_type, bucket_kind, bucket
),
extremes AS (
    SELECT taxi_type, bucket_kind,
        first(bucket ORDER BY compared DESC, bucket DESC) AS heavy,
        first(avg_co2 ORDER BY compared DESC, bucket DESC) AS heavy_avg_co2,
        first(bucket ORDER BY compared, bucket DESC) AS light,
        first(avg_co2 ORDER BY compared, bucket DESC) AS light_avg_co2
    FROM means GROUP BY ALL
)
"""
_WEEKDAY_NAMES_SQL = "['Sun', 'Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat']"


def largest_co2_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip with the highest CO2 for each service."""
    trips = (
        TripDataset(spark, data_dir).rated_trips().select(*FACT_COLUMNS, "trip_co2_kgs")
    )
    return with_timing(extremes.largest_co2_trip(trips)).select(
        *extremes.LARGEST_TRIP_COLUMNS
    )


LARGEST_CO2_TRIP_SQL = f"{_REPORT_LAYERS_SQL} FROM largest"


def avg_co2_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean CO2 per trip for each hour, weekday, week and month, across all years."""
    return extremes.avg_co2_by_bucket(
        hourly_totals(TripDataset(spark, data_dir).rated_trips())
    )


AVG_CO2_BY_BUCKET_SQL = f"{_REPORT_LAYERS_SQL} SELECT * EXCLUDE (compared) FROM means"


def rank_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hours, weekdays, weeks and months by mean CO2, both descending and ascending."""
    return extremes.rank_buckets(avg_co2_by_bucket(spark, data_dir))


def rank_buckets_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hours, weekdays, weeks and months within each year to compare ranks across years."""
    hourly = hourly_totals(TripDataset(spark, data_dir).measured_trips())
    hourly_with_year = hourly.withColumn("pickup_year", F.year("pickup_date"))
    group_cols = ("taxi_type", "pickup_year")
    return extremes.rank_buckets(
        extremes.avg_co2_by_bucket(hourly_with_year, by=group_cols), group_cols
    )


def _ranks_sql(partition_by: str) -> str:
    return f"""* EXCLUDE (compared),
    rank() OVER (PARTITION BY {partition_by}, bucket_kind ORDER BY compared DESC)::INT AS r_desc,
    rank() OVER (PARTITION BY {partition_by}, bucket_kind ORDER BY compared)::INT AS r_asc"""


RANK_BUCKETS_SQL = f"{_REPORT_LAYERS_SQL} SELECT {_ranks_sql('taxi_type')} FROM means"
RANK_BUCKETS_BY_YEAR_SQL = f"""{_REPORT_LAYERS_SQL}
SELECT {_ranks_sql('taxi_type, pickup_year')} FROM (
    SELECT taxi_type, pickup_year, bucket_kind, bucket, favg(trip_co2_kgs) AS avg_co2,
        round(round(avg_co2, 12), 9) AS compared
    FROM bucketed WHERE trip_co2_kgs IS NOT NULL
    GROUP BY taxi_type, pickup_year, bucket_kind, bucket)
"""


def heavy_light_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's hours of the day with the highest and lowest mean CO2 per trip."""
    return extremes.get_extremes_for_kind(
        TripDataset(spark, data_dir).rated_trips(), HOUR
    )


def heavy_light_dow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's weekdays (0 = Sunday) with the highest and lowest mean CO2 per trip."""
    return extremes.get_extremes_for_kind(
        TripDataset(spark, data_dir).rated_trips(), WEEKDAY
    )


def heavy_light_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's ISO weeks with the highest and lowest mean CO2 per trip."""
    return extremes.get_extremes_for_kind(
        TripDataset(spark, data_dir).rated_trips(), WEEK
    )


def heavy_light_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's months of the year with the highest and lowest mean CO2 per trip."""
    return extremes.get_extremes_for_kind(
        TripDataset(spark, data_dir).rated_trips(), MONTH
    )


def _heavy_light_sql(kind: BucketKind) -> str:
    return f"""{_REPORT_LAYERS_SQL}
    SELECT taxi_type, heavy AS heavy_{kind.tag}, heavy_avg_co2 AS heavy_{kind.tag}_avg_co2,
        light AS light_{kind.tag}, light_avg_co2 AS light_{kind.tag}_avg_co2
    FROM extremes WHERE bucket_kind = '{kind.name}'"""


HEAVY_LIGHT_HOUR_SQL = _heavy_light_sql(HOUR)
HEAVY_LIGHT_DOW_SQL = _heavy_light_sql(WEEKDAY)
HEAVY_LIGHT_WEEK_SQL = _heavy_light_sql(WEEK)
HEAVY_LIGHT_MONTH_SQL = _heavy_light_sql(MONTH)


def weekday_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names of each service's weekdays with the highest and lowest mean CO2 per trip."""
    return heavy_light_dow(spark, data_dir).select(
        "taxi_type",
        measures.weekday_label(F.col("heavy_dow")).alias("heavy_day"),
        measures.weekday_label(F.col("light_dow")).alias("light_day"),
    )


WEEKDAY_LABEL_SQL = f"""{_REPORT_LAYERS_SQL}
SELECT taxi_type, {_WEEKDAY_NAMES_SQL}[heavy + 1] AS heavy_day,
    {_WEEKDAY_NAMES_SQL}[light + 1] AS light_day
FROM extremes WHERE bucket_kind = 'dow'
"""


def monthly_co2_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total CO2 per service for each month with trips, ordered by month."""
    monthly_totals = series.monthly_co2_totals(
        TripDataset(spark, data_dir).rated_trips()
    )
    return monthly_totals.orderBy("month", "taxi_type")


MONTHLY_CO2_TOTALS_SQL = f"""{TRIP_LAYERS_SQL}
SELECT taxi_type, month, sum(trip_co2_kgs) AS total_co2_kg FROM enriched GROUP BY ALL
"""


def monthly_co2_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the monthly CO2 totals to one column per service for charting."""
    monthly_totals = series.monthly_co2_totals(
        TripDataset(spark, data_dir).rated_trips()
    )
    return series.monthly_co2_pivot(monthly_totals)


MONTHLY_CO2_PIVOT_SQL = f"""{TRIP_LAYERS_SQL}
SELECT month, sum(trip_co2_kgs) FILTER (taxi_type = 'GREEN') AS green,
    sum(trip_co2_kgs) FILTER (taxi_type = 'YELLOW') AS yellow
FROM enriched GROUP BY ALL
"""


def emissions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analysis stage: each service's top trip and top and bottom time buckets by CO2."""
    dataset = TripDataset(spark, data_dir)
    publish_views(dataset.clean_tables(), dataset.rates())
    return run_analysis(Warehouse.scratch(spark))


EMISSIONS_REPORT_SQL = f"""{_REPORT_LAYERS_SQL}
SELECT taxi_type, trip_co2_kgs AS largest_co2_kg, pickup_ts AS largest_pickup_ts,
    h.heavy AS heavy_hour, h.light AS light_hour,
    {_WEEKDAY_NAMES_SQL}[d.heavy + 1] AS heavy_day, {_WEEKDAY_NAMES_SQL}[d.light + 1] AS light_day,
    w.heavy AS heavy_week, w.light AS light_week, m.heavy AS heavy_month, m.light AS light_month
FROM largest
JOIN (FROM extremes WHERE bucket_kind = 'hour') AS h USING (taxi_type)
JOIN (FROM extremes WHERE bucket_kind = 'dow') AS d USING (taxi_type)
JOIN (FROM extremes WHERE bucket_kind = 'week') AS w USING (taxi_type)
JOIN (FROM extremes WHERE bucket_kind = 'month') AS m USING (taxi_type)
"""
