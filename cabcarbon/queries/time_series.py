"""Time series queries for CO2 and traffic by date and time of day."""

from pyspark.sql import DataFrame, SparkSession

from cabcarbon.operators import activity, series, speeds
from cabcarbon.operators.facts import with_timing
from cabcarbon.plans.dataset import TripDataset
from cabcarbon.queries.shared_sql import TRIP_LAYERS_SQL


def co2_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trips, miles and CO2 by service, year and month, with subtotals and a grand total."""
    return series.calendar_rollup(TripDataset(spark, data_dir).rated_trips())


CO2_CALENDAR_ROLLUP_SQL = f"""{TRIP_LAYERS_SQL}
SELECT coalesce(e.taxi_type, 'ALL') AS taxi_type,
    coalesce(strftime(month, '%Y-%m'), pickup_year::VARCHAR, 'ALL') AS period, count(*) AS n_trips,
    sum(trip_distance) AS total_miles, sum(trip_co2_kgs) AS total_co2_kg,
    avg(trip_co2_kgs) AS avg_co2
FROM enriched AS e GROUP BY CUBE (e.taxi_type), ROLLUP (pickup_year, month) HAVING n_trips > 0
"""


def monthly_co2_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year CO2 ratios and year-to-date totals."""
    monthly_totals = series.monthly_co2_totals(
        TripDataset(spark, data_dir).measured_trips()
    )
    return series.year_over_year(monthly_totals)


MONTHLY_CO2_YEAR_OVER_YEAR_SQL = f"""{TRIP_LAYERS_SQL},
monthly AS (SELECT taxi_type, month, sum(trip_co2_kgs) AS total_co2_kg FROM measured GROUP BY ALL)
SELECT m.*, m.total_co2_kg / nullif(a.total_co2_kg, 0) AS month_ratio,
    m.total_co2_kg / nullif(b.total_co2_kg, 0) AS year_ratio,
    sum(m.total_co2_kg) OVER (PARTITION BY m.taxi_type, year(m.month) ORDER BY m.month)
        AS ytd_co2_kg
FROM monthly AS m
LEFT JOIN monthly AS a ON a.taxi_type = m.taxi_type AND a.month = m.month - INTERVAL 1 MONTH
LEFT JOIN monthly AS b ON b.taxi_type = m.taxi_type AND b.month = m.month - INTERVAL 1 YEAR
"""


def daily_co2_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily CO2 series per service with 7-day and 28-day trailing means."""
    daily_totals = series.daily_co2(TripDataset(spark, data_dir).measured_trips())
    return series.with_trailing_means(daily_totals)


DAILY_CO2_ROLLING_SQL = f"""{TRIP_LAYERS_SQL},
days AS (
    SELECT taxi_type,
        unnest(range(DATE '2015-01-01', DATE '2025-01-01', INTERVAL 1 DAY))::DATE AS pickup_date
    FROM (SELECT DISTINCT taxi_type FROM measured)
),
daily AS (
    SELECT taxi_type, pickup_date, count(pickup_ts) AS n_trips,
        coalesce(sum(trip_co2_kgs), 0) AS total_co2_kg
    FROM days LEFT JOIN (SELECT *, pickup_ts::DATE AS pickup_date FROM measured)
    USING (taxi_type, pickup_date) GROUP BY ALL
)
SELECT *,
    if(pickup_date >= '2015-01-07', avg(total_co2_kg) OVER (w ROWS 6 PRECEDING), NULL) AS mean_7d,
    if(pickup_date >= '2015-01-28', avg(total_co2_kg) OVER (w ROWS 27 PRECEDING), NULL) AS mean_28d
FROM daily WINDOW w AS (PARTITION BY taxi_type ORDER BY pickup_date)
"""


def hour_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean CO2 per trip and median speed by weekday and hour.

    Speed helps distinguish long trips from slow traffic.
    """
    return speeds.hour_weekday_profile(
        with_timing(TripDataset(spark, data_dir).measured_trips())
    )


HOUR_WEEKDAY_PROFILE_SQL = f"""{TRIP_LAYERS_SQL}
SELECT taxi_type, day_of_week, hour_of_day, count(*) AS n_trips, avg(trip_co2_kgs) AS avg_co2,
    median(avg_mph) FILTER (seconds > 0) AS median_mph
FROM measured GROUP BY ALL
"""


def speed_outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a robust mean speed per service and hour by iteratively removing outliers."""
    return speeds.clip_speeds(with_timing(TripDataset(spark, data_dir).trips()))


def hourly_co2_apportioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly CO2 totals, prorating each trip across the hours it spans."""
    return activity.allocate_co2_by_hour(TripDataset(spark, data_dir).measured_trips())


HOURLY_CO2_APPORTIONED_SQL = f"""{TRIP_LAYERS_SQL},
hours AS (
    SELECT *, coalesce(epoch_us(dropoff_ts) - epoch_us(pickup_ts), 0) AS micros,
        unnest(generate_series(date_trunc('hour', pickup_ts), coalesce(dropoff_ts, pickup_ts),
            INTERVAL 1 HOUR)) AS hour_start
    FROM measured
),
shares AS (
    SELECT *, if(micros = 0, 1, (epoch_us(least(dropoff_ts, hour_start + INTERVAL 1 HOUR))
        - epoch_us(greatest(pickup_ts, hour_start))) / micros) AS share
    FROM hours
)
SELECT taxi_type, hour_start, count(*) AS n_trips, sum(share * trip_co2_kgs) AS co2_kg
FROM shares WHERE share > 0 GROUP BY ALL
"""


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily peak number of concurrent trips, a lower bound on fleet size."""
    return activity.compute_peak_concurrency(TripDataset(spark, data_dir).trips())


PEAK_CONCURRENT_TRIPS_SQL = f"""{TRIP_LAYERS_SQL},
events AS (
    SELECT taxi_type, unnest([pickup_ts, dropoff_ts, dropoff_ts::DATE::TIMESTAMP]) AS instant,
        unnest([1, -1, 0]) AS step
    FROM trips WHERE dropoff_ts > pickup_ts
),
levels AS (
    SELECT *, sum(step) OVER (PARTITION BY taxi_type ORDER BY instant)::BIGINT AS level FROM events
)
SELECT taxi_type, instant::DATE AS service_date, max(level) AS peak_trips,
    first(instant ORDER BY level DESC, instant) AS peak_ts
FROM levels WHERE level > 0 GROUP BY ALL
"""
