"""DuckDB CTEs that transform raw rows into enriched trips, shared by the SQL queries."""

from cabcarbon.schema import SERVICES, TRIP_COLUMNS

TRIP_COLUMN_LIST = ", ".join(TRIP_COLUMNS)

# The same columns, with the timestamps aliased to each service's source column names.
YELLOW_COLUMN_LIST, GREEN_COLUMN_LIST = (
    ", ".join(
        [f"pickup_ts AS {s.pickup}", f"dropoff_ts AS {s.dropoff}", *TRIP_COLUMNS[2:]]
    )
    for s in SERVICES
)

TRIP_LAYERS_SQL = f"""
WITH RECURSIVE services(taxi_type) AS (VALUES ('YELLOW'), ('GREEN')),
delivered AS (
    SELECT taxi_type, source_month, {TRIP_COLUMN_LIST} FROM (
        SELECT 'YELLOW' AS taxi_type, tpep_pickup_datetime AS pickup_ts,
               tpep_dropoff_datetime AS dropoff_ts, * FROM yellow_trips
        UNION ALL BY NAME
        SELECT 'GREEN' AS taxi_type, lpep_pickup_datetime AS pickup_ts,
               lpep_dropoff_datetime AS dropoff_ts, * FROM green_trips)
),
reissued AS (
    SELECT 'YELLOW' AS taxi_type, source_month, {TRIP_COLUMN_LIST}, revision FROM (
        SELECT tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts, * REPLACE (
            try_cast(passenger_count AS INT) AS passenger_count,
            try_cast(ratecodeid AS INT) AS ratecodeid,
            try_cast(payment_type AS INT) AS payment_type)
        FROM yellow_reissues)
),
yellow_versions AS (
    SELECT *, 0 AS revision FROM delivered WHERE taxi_type = 'YELLOW' UNION ALL FROM reissued
),
yellow_newest AS (
    FROM yellow_versions QUALIFY revision = max(revision) OVER (PARTITION BY source_month)
),
judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN year(pickup_ts) NOT BETWEEN 2015 AND 2024
               OR year(dropoff_ts) NOT BETWEEN 2015 AND 2024 THEN 'year_range' END,
        CASE WHEN passenger_count IS NULL OR passenger_count = 0 THEN 'zero_passengers' END,
        CASE WHEN trip_distance <= 0 THEN 'nonpositive_distance' END,
        CASE WHEN trip_distance > 100 OR isnan(trip_distance) THEN 'excess_distance' END,
        CASE WHEN dropoff_ts < pickup_ts THEN 'negative_duration' END,
        CASE WHEN epoch_us(dropoff_ts) - epoch_us(pickup_ts) > 86400e6 THEN 'excess_duration' END
    ) AS broken_rules, split_part(broken_rules, ',', 1) AS first_rule
    FROM delivered
),
clean AS (SELECT * EXCLUDE (broken_rules, first_rule) FROM judged WHERE broken_rules = ''),
trips AS (
    SELECT *, year(pickup_ts)::INT AS pickup_year,
        date_trunc('month', pickup_ts)::TIMESTAMP AS month,
        coalesce(epoch_us(dropoff_ts) // 1000000 - epoch_us(pickup_ts) // 1000000, 0) AS seconds,
        seconds / 60 AS trip_duration_minutes, seconds / 3600 AS trip_duration_hours,
        if(seconds = 0, 0, trip_distance / trip_duration_hours) AS avg_mph,
        hour(pickup_ts) AS hour_of_day, dayofweek(pickup_ts) AS day_of_week,
        weekofyear(pickup_ts) AS week_of_year, month(pickup_ts) AS month_of_year
    FROM clean WHERE pickup_ts IS NOT NULL
),
vehicles AS (
    SELECT vehicle_type, vehicle_year_avg, try_cast(trim(co2_grams_per_mile) AS DOUBLE) AS rate,
        if(vehicle_type ILIKE '%yellow%', 'YELLOW', if(vehicle_type ILIKE '%green%', 'GREEN', NULL))
            AS taxi_type
    FROM vehicle_emissions
    WHERE regexp_full_match(co2_grams_per_mile, '[-+.0-9eE ]+') AND rate IS NOT NULL
),
factors AS (
    SELECT taxi_type, avg(rate) AS factor FROM vehicles WHERE taxi_type IS NOT NULL GROUP BY ALL
),
enriched AS (
    SELECT *, trip_distance * factor / 1000 AS trip_co2_kgs
    FROM trips JOIN factors USING (taxi_type)
),
measured AS (FROM enriched WHERE trip_distance IS NOT NULL)
"""
