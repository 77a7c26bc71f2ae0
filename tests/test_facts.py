from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from cabcarbon.frames import create_small_dataframe
from cabcarbon.functions.measures import weekday_label
from cabcarbon.operators.factors import emission_factors, parse_emission_rate
from cabcarbon.operators.facts import audit_taxi_types, enrich_trips, sample_day
from cabcarbon.queries import facts as fact_queries
from cabcarbon.sources.tables import TABLE_SCHEMAS
from tests.builders import VEHICLES, build_factors_df, trip, build_trips_df


@pytest.mark.parametrize(
    ("row", "expected"),
    [
        (trip(), (30, 0.5, 20, 3.8, 8, 1, 23, 6)),
        (trip(taxi_type="GREEN"), (30, 0.5, 20, 3.5, 8, 1, 23, 6)),
        (trip(trip_distance=None), (30, 0.5, None, None, 8, 1, 23, 6)),
        (trip(seconds=None, trip_distance=None), (0, 0, 0, None, 8, 1, 23, 6)),
        (trip(seconds=-60), (0, 0, 0, 3.8, 8, 1, 23, 6)),
        (
            trip("2021-01-03 08:00:00.9", 0.2),
            (1 / 60, 1 / 3600, 36_000, 3.8, 8, 0, 53, 1),
        ),
        (trip("2024-12-30 23:00:00.1", 0.8), (0, 0, 0, 3.8, 23, 1, 1, 12)),
        (trip("2024-03-10 02:30", 3_600), (60, 1, 10, 3.8, 2, 0, 10, 3)),
    ],
)
def test_derives_duration_speed_co2_and_calendar_features(spark, row, expected):
    enriched_row = enrich_trips(
        build_trips_df(spark, [row]), build_factors_df(spark)
    ).first()
    assert tuple(enriched_row)[5:] == pytest.approx(expected)


def test_emission_factors_average_vehicle_rates_by_taxi_type(spark):
    vehicles_df = create_small_dataframe(
        spark, VEHICLES, TABLE_SCHEMAS["vehicle_emissions"]
    )
    assert emission_factors(vehicles_df).collect() == [
        ("green", 350.0),
        ("yellow", 380.0),
    ]


def test_parse_emission_rate_accepts_only_decimal_or_scientific_notation(spark):
    valid = {"12": 12, " +1.5 ": 1.5, "-.5": -0.5, "7.": 7, "2.33e+02": 233}
    invalid = dict.fromkeys(
        ["", "NaN", "Infinity", "12d", "0x1p3", "1,5", "12\n", "١٢", "1 g", "."]
    )
    raw_df = create_small_dataframe(
        spark, [(text,) for text in valid | invalid], "co2_grams_per_mile string"
    )
    assert dict(raw_df.select("*", parse_emission_rate()).collect()) == valid | invalid


def test_service_without_factor_is_dropped_from_enriched_fact_but_still_audited(spark):
    trips_df = build_trips_df(
        spark, [trip(), trip(taxi_type="GREEN"), trip(taxi_type="green")]
    )
    assert (
        enrich_trips(trips_df, build_factors_df(spark, yellow=380.0, blue=1.0)).count()
        == 1
    )
    assert [row[:2] for row in audit_taxi_types(trips_df).collect()] == [
        ("GREEN", 2),
        ("YELLOW", 1),
    ]


def test_duplicate_lookup_keys_do_not_cause_join_fan_out(spark):
    factors_df = build_factors_df(spark, yellow=300.0, YELLOW=500.0)
    (enriched_row,) = enrich_trips(
        build_trips_df(spark, [trip()]), factors_df
    ).collect()
    assert enriched_row.trip_co2_kgs == 4.0


def test_weekday_labels(spark):
    days_df = create_small_dataframe(
        spark, [(0,), (6,), (7,), (8,), (-1,), (None,)], "day bigint"
    )
    labels = [
        label for (label,) in days_df.select(weekday_label(F.col("day"))).collect()
    ]
    assert labels == ["Sun", "Sat", "Sun", "8", "-1", None]


def test_sample_day_respects_size_limit_and_is_independent_of_row_order(spark):
    same_day_trips = [trip(f"2020-05-05 {hour:02}:00") for hour in range(24)]
    trips = [trip("2020-05-04 23:59:59.999999"), *same_day_trips, trip("2020-05-06")]
    sample, reordered_sample = (
        sample_day(build_trips_df(spark, rows), date(2020, 5, 5), size=10).collect()
        for rows in (trips, reversed(trips))
    )
    assert sample == reordered_sample
    assert [row.pickup_ts.date() for row in sample] == [date(2020, 5, 5)] * 10


def test_sample_day_returns_all_trips_when_below_size_limit(spark, odd_data):
    fact_rows = fact_queries.enrich_trips(spark, odd_data).collect()
    expected = [row for row in fact_rows if row.pickup_ts.date() == date(2015, 1, 1)]
    assert (
        Counter(fact_queries.sample_day(spark, odd_data).collect())
        == Counter(expected)
        != {}
    )
