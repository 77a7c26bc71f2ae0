import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import pairwise

import pytest

from cabcarbon.operators import shifts
from cabcarbon.operators.empty_miles import RepositioningLimits, match_empty_legs
from cabcarbon.operators.facts import with_co2
from cabcarbon.queries import what_if
from tests.builders import build_factors_df, trip, build_trips_df
from tests.compare import query_sql_layers


def build_numbered_trips(spark, trips):
    return shifts.assign_trip_ids(
        with_co2(build_trips_df(spark, trips), build_factors_df(spark))
    )


def build_route_trip(pickup_time, minutes, origin, destination, miles, **overrides):
    route = {
        "pulocationid": origin,
        "dolocationid": destination,
        "trip_distance": miles,
    }
    return trip(f"2024-06-03 {pickup_time}", 60 * minutes, **route, **overrides)


def collect_shifts(trips_df, limits=RepositioningLimits()):
    links_df = shifts.link_trips(trips_df, match_empty_legs(trips_df, limits))
    return shifts.vehicle_shifts(trips_df, links_df).collect()


def test_groups_linked_trips_into_one_shift(spark):
    trips_df = build_numbered_trips(
        spark,
        [
            build_route_trip("08:00", 15, 1, 2, 2.0),
            build_route_trip("08:25", 10, 2, 3, 1.0),
            build_route_trip("09:05", 10, 2, 1, 2.0),
            # Not linked: unreachable in time, a different service, or in the next duty period.
            build_route_trip("09:25", 10, 9, 1, 40.0),
            build_route_trip("08:26", 10, 2, 3, 1.0, taxi_type="GREEN"),
            build_route_trip("16:40", 15, 1, 2, 2.0),
            build_route_trip("17:05", 15, 2, 1, 2.0),
        ],
    )
    shift_rows = collect_shifts(trips_df)
    assert sorted(row.n_trips for row in shift_rows) == [1, 1, 1, 1, 3]
    longest = max(shift_rows, key=lambda row: row.n_trips)
    assert (f"{longest.shift_start:%H:%M}", f"{longest.shift_end:%H:%M}") == (
        "08:00",
        "09:15",
    )
    assert longest[4:] == pytest.approx((5.0, 1.0, 1.9, 0.38))


def test_consecutive_trips_within_max_gap_form_one_shift(spark):
    start = datetime(2024, 6, 3, 6, 0, 20)
    trip_rows = [
        trip(
            start + timedelta(minutes=13 * i),
            660,
            pulocationid=i % 7,
            dolocationid=(i + 1) % 7,
        )
        for i in range(20)
    ]
    trips_df = build_numbered_trips(spark, trip_rows)
    assert [shift.n_trips for shift in collect_shifts(trips_df)] == [20]
    assert len(collect_shifts(trips_df, RepositioningLimits(max_minutes=1))) == 20


def test_link_precision_and_recall_on_simulated_cabs(spark):
    rng = random.Random(5)
    trip_rows = []
    true_links = set()
    for cab in range(30):
        pickup_ts, zone, cab_trips = (
            datetime(2024, 6, 3, 6, cab, 0, cab),
            rng.randrange(100),
            [],
        )
        for _ in range(15):
            destination = (zone + rng.randint(1, 12)) % 100
            miles = 0.5 * ((destination - zone) % 100)
            route = {
                "pulocationid": zone,
                "dolocationid": destination,
                "trip_distance": miles,
            }
            cab_trips.append(trip(pickup_ts, 240 * miles, **route))
            pickup_ts = cab_trips[-1]["dropoff_ts"] + timedelta(
                seconds=rng.randint(240, 600)
            )
            zone = (destination + (rng.random() < 0.25)) % 100
        trip_rows += cab_trips
        true_links |= {(a["pickup_ts"], b["pickup_ts"]) for a, b in pairwise(cab_trips)}
    # Trips on the next day provide the distances between adjacent zones.
    adjacent_routes = [
        dict(pulocationid=z, dolocationid=(z + 1) % 100, trip_distance=0.5)
        for z in range(100)
    ]
    trips_df = build_numbered_trips(
        spark,
        trip_rows + [trip("2024-06-04 12:00", **fields) for fields in adjacent_routes],
    )
    pickup_by_id = dict(trips_df.select("trip_id", "pickup_ts").collect())
    links = shifts.link_trips(trips_df, match_empty_legs(trips_df)).collect()
    inferred_links = {
        (pickup_by_id[link.previous_id], pickup_by_id[link.trip_id]) for link in links
    }
    assert len(inferred_links & true_links) >= 0.8 * max(
        len(inferred_links), len(true_links)
    )


@pytest.mark.parametrize("max_broadcast_rows", [0, 500_000])
def test_retains_low_volume_zone_distances_at_high_cardinality(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr("cabcarbon.frames.MAX_BROADCAST_ROWS", max_broadcast_rows)
    high_volume_trips = [
        build_route_trip("06:00", 5, zone, zone, 1.0) for zone in range(2_100)
    ] * 3
    low_volume_trips = [
        build_route_trip("08:00", 10, 9_001, 9_001, 0.5),
        build_route_trip("08:30", 10, 9_001, 9_002, 2.0),
        build_route_trip("09:00", 10, 9_001, 9_003, 9.0),
        build_route_trip("09:00", 10, 9_004, 9_005, 9.0, taxi_type="GREEN"),
    ]
    legs = match_empty_legs(
        build_numbered_trips(spark, high_volume_trips + low_volume_trips)
    ).collect()
    actual = sorted((leg.cab.zone, leg.fare.zone, leg.empty_miles) for leg in legs)
    assert actual == [(9_001, 9_001, 0.5), (9_002, 9_001, 2.0)]


@pytest.fixture(scope="module")
def busy_morning():
    rng = random.Random(13)
    random_trips = [
        trip(
            datetime(2024, 6, 3, 6) + timedelta(seconds=rng.randrange(4 * 3_600)),
            rng.randrange(1_200),
            pulocationid=rng.randrange(20),
            dolocationid=rng.randrange(20),
            trip_distance=rng.uniform(1, 8),
        )
        for _ in range(1_000)
    ]
    duplicate_trips = [build_route_trip("07:00", 5, 30, 31, 1.0)] * 250 + [
        build_route_trip("07:15", 5, 31, 32, 1.0)
    ] * 250
    burst_trips = [
        build_route_trip(f"08:00:{i % 60:02}", 5, 40, 41, 1 + i / 100)
        for i in range(120)
    ]
    burst_trips += [
        build_route_trip(f"08:10:{i % 60:02}", 5, 41, 42, 3 + i / 100)
        for i in range(100)
    ]
    return random_trips + duplicate_trips + burst_trips


def test_links_and_shifts_are_independent_of_size_thresholds_and_row_order(
    spark, busy_morning, monkeypatch
):
    trips_df = build_numbered_trips(spark, busy_morning)
    legs_df = match_empty_legs(trips_df)
    expected_links = set(shifts.link_trips(trips_df, legs_df, 1_000_000).collect())
    assert set(shifts.link_trips(trips_df, legs_df, 20).collect()) == expected_links

    def normalize_shifts(shift_rows):
        return Counter(
            (*shift[:4], *(round(miles, 7) for miles in shift[4:6]))
            for shift in shift_rows
        )

    expected_shifts = normalize_shifts(collect_shifts(trips_df))
    monkeypatch.setattr("cabcarbon.frames.MAX_BROADCAST_ROWS", 0)
    assert (
        set(shifts.link_trips(trips_df, match_empty_legs(trips_df), 20).collect())
        == expected_links
    )
    assert (
        normalize_shifts(
            collect_shifts(shifts.assign_trip_ids(trips_df.repartition(3)))
        )
        == expected_shifts
    )


def test_links_are_one_to_one_and_within_repositioning_limits(spark, busy_morning):
    trips_df = build_numbered_trips(spark, busy_morning)
    limits = RepositioningLimits(max_minutes=45, max_mph=20)
    legs_df = match_empty_legs(trips_df, limits)
    links = shifts.link_trips(trips_df, legs_df).collect()
    trips_by_id = {row.trip_id: row for row in trips_df.collect()}

    assert len({link.trip_id for link in links}) == len(links)
    assert sum(leg.n for leg in legs_df.collect()) == len(links)
    assert len({link.previous_id for link in links}) == len(links) > 900
    assert sum(trips_by_id[link.trip_id].pulocationid == 31 for link in links) == 250
    for link in links:
        previous_trip = trips_by_id[link.previous_id]
        next_trip = trips_by_id[link.trip_id]
        gap_hours = (next_trip.pickup_ts - previous_trip.dropoff_ts) / timedelta(
            hours=1
        )
        assert 0 < 60 * gap_hours <= limits.max_minutes
        assert link.empty_miles <= min(limits.max_mph * gap_hours, limits.max_miles)


def test_yearly_summary_accounts_for_every_trip(spark, odd_data):
    co2_groups = (
        query_sql_layers("FROM measured", odd_data)
        .groupby(["taxi_type", "pickup_year"])
        .trip_co2_kgs
    )
    summary_rows = what_if.empty_mile_co2(spark, odd_data).collect()
    assert {
        row[:2]: (row.n_shifts + row.n_empty_legs, row.fare_co2_kg)
        for row in summary_rows
    } == {key: pytest.approx((len(co2), co2.sum())) for key, co2 in co2_groups}
    shift_rows = what_if.vehicle_shifts(spark, odd_data).collect()
    assert (
        sum(row.n_shifts for row in summary_rows)
        == len(shift_rows)
        < sum(row.n_trips for row in shift_rows)
    )
    assert sum(r.empty_co2_kg for r in summary_rows) == pytest.approx(
        sum(r.empty_co2_kg for r in shift_rows)
    )
    for row in summary_rows:
        assert row.empty_co2_kg == pytest.approx(
            row.empty_miles * row.fare_co2_kg / row.fare_miles
        )


def test_resolves_long_trip_chains_without_materializing_intermediate_results(
    spark, monkeypatch
):
    start = datetime(2024, 6, 3, 6, 0, 20)
    route = {"pulocationid": 1, "dolocationid": 1}
    trip_rows = [
        trip(start + timedelta(minutes=5 * i), 120, **route) for i in range(100)
    ]
    trips_df = build_numbered_trips(spark, trip_rows)
    materialized_dfs = []
    for name in ("checkpoint", "stash"):
        materialize = getattr(shifts, name)
        monkeypatch.setattr(
            shifts, name, lambda df, f=materialize: materialized_dfs.append(df) or f(df)
        )
    assert [shift.n_trips for shift in collect_shifts(trips_df)] == [100]
    assert not materialized_dfs


def test_sort_threshold_does_not_change_shifts_for_skewed_duty_periods(
    spark, busy_morning
):
    evening_trips = [
        build_route_trip("20:00", 15, 1, 2, 2.0),
        build_route_trip("20:25", 10, 2, 3, 1.0),
        trip(seconds=None),
    ]
    trips_df = build_numbered_trips(spark, busy_morning[-720:] + evening_trips)

    def compute_shifts(max_sorted_rows):
        links_df = shifts.link_trips(
            trips_df, match_empty_legs(trips_df), max_sorted_rows
        )
        rows = shifts.vehicle_shifts(trips_df, links_df, max_sorted_rows).collect()
        return Counter(
            (*row[:4], *(round(value, 7) for value in row[4:])) for row in rows
        )

    assert compute_shifts(20) == compute_shifts(1_000_000)
