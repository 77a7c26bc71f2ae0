import random
from datetime import date, datetime, time, timedelta

import pytest

from cabcarbon.operators.activity import allocate_co2_by_hour, compute_peak_concurrency
from cabcarbon.operators.facts import with_co2
from tests.builders import build_factors_df, trip, build_trips_df


@pytest.mark.parametrize(
    ("row", "shares_by_hour"),
    [
        (trip("2024-03-10 01:30", 7_200), {1: 0.25, 2: 0.5, 3: 0.25}),
        (trip("2024-06-03 08:30", 1_800), {8: 1}),
        (trip("2024-06-03 08:59:59.999999", 0.000004), {8: 0.25, 9: 0.75}),
        (trip("2024-06-03 08:00", 0), {8: 1}),
        (trip("2024-06-03 08:59:59.999999", None), {8: 1}),
    ],
    ids=[
        "over a clock change",
        "ends on the hour",
        "microseconds",
        "no time",
        "no drop-off",
    ],
)
def test_co2_is_allocated_to_hours_in_proportion_to_duration(
    spark, row, shares_by_hour
):
    emissions_df = with_co2(
        build_trips_df(spark, [row]), build_factors_df(spark, yellow=100.0)
    )
    actual = {
        hourly_row.hour_start.hour: hourly_row.co2_kg
        for hourly_row in allocate_co2_by_hour(emissions_df).collect()
    }
    assert actual == pytest.approx(shares_by_hour)


def test_adjacent_trips_are_not_concurrent(spark):
    trips = [
        trip("2024-06-03 23:00"),
        trip("2024-06-03 23:30"),
        trip("2024-06-03 23:30", 0),
    ]
    assert compute_peak_concurrency(build_trips_df(spark, trips)).collect() == [
        ("YELLOW", date(2024, 6, 3), 1, datetime(2024, 6, 3, 23))
    ]


def test_peak_concurrency_matches_brute_force(spark):
    rng = random.Random(14)
    trips = [
        trip(
            datetime(2024, 3, 8) + timedelta(seconds=30 * rng.randrange(12_000)),
            rng.choice((0.5, 30, 120, 3_600, 86_400)),
        )
        for _ in range(400)
    ]
    timestamps = {t["pickup_ts"] for t in trips}
    timestamps |= {datetime.combine(t["dropoff_ts"], time()) for t in trips}
    expected = {}
    for timestamp in sorted(timestamps):
        n_active_trips = sum(
            t["pickup_ts"] <= timestamp < t["dropoff_ts"] for t in trips
        )
        if n_active_trips > expected.get(timestamp.date(), (0,))[0]:
            expected[timestamp.date()] = (n_active_trips, timestamp)
    actual = compute_peak_concurrency(build_trips_df(spark, trips)).collect()
    assert {row.service_date: row[2:] for row in actual} == expected
