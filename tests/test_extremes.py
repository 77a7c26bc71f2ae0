from datetime import datetime

import pytest

from cabcarbon.operators.extremes import HOUR, get_extremes_for_kind, largest_co2_trip
from cabcarbon.operators.facts import enrich_trips, with_co2
from cabcarbon.operators.zones import top_routes_by_co2
from tests.builders import build_factors_df, trip, build_trips_df


def enriched(spark, trips):
    return enrich_trips(build_trips_df(spark, trips), build_factors_df(spark))


@pytest.mark.parametrize(
    ("miles_by_hour", "heavy", "light"),
    [
        ({3: [9.0], 9: [9.0], 1: [1.0], 5: [1.0], 20: [4.0]}, 9, 5),
        ({3: [0.1, 0.2, 0.3], 4: [0.2], 2: [0.05]}, 4, 2),
        ({3: [2.0, None], 9: [1.5], 23: [None]}, 3, 9),
        ({7: [1.0]}, 7, 7),
        ({7: [None], 8: [None]}, 8, 8),
    ],
    ids=[
        "ties",
        "tie within rounding",
        "null mean is last",
        "lone bucket",
        "only null means",
    ],
)
def test_finds_hours_with_highest_and_lowest_mean_co2(
    spark, miles_by_hour, heavy, light
):
    trips = [
        trip(f"2024-06-03 {hour:02}:00", trip_distance=miles)
        for hour, distances in miles_by_hour.items()
        for miles in distances
    ]
    (actual,) = get_extremes_for_kind(enriched(spark, trips), HOUR).collect()
    assert (actual.heavy_hour, actual.light_hour) == (heavy, light)


def test_largest_co2_trip_breaks_ties_by_earliest_pickup_and_ranks_nulls_last(spark):
    trips = [
        trip("2020-01-01", trip_distance=None),
        trip("2022-01-01"),
        trip("2021-01-01"),
        trip("2019-01-01", taxi_type="GREEN", trip_distance=None),
    ]
    assert [row[:2] for row in largest_co2_trip(enriched(spark, trips)).collect()] == [
        ("YELLOW", datetime(2021, 1, 1)),
        ("GREEN", datetime(2019, 1, 1)),
    ]


def test_top_routes_break_ties_by_zone_despite_floating_point_error(spark):
    # Every route totals 3.3 miles, putting its CO2 exactly on a six-decimal rounding boundary.
    trips = [
        trip(pulocationid=zone, trip_distance=hundredths / 100)
        for zone in range(1, 21)
        for hundredths in (7 * zone, 330 - 7 * zone)
    ]
    co2_df = with_co2(
        build_trips_df(spark, trips), build_factors_df(spark, yellow=378.325)
    )
    assert all(
        row.co2_rank == row.pulocationid for row in top_routes_by_co2(co2_df).collect()
    )
