import math
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from cabcarbon.operators import cleaning
from cabcarbon.operators.duplicates import (
    count_duplicates,
    drop_duplicate_trips,
    summarize_voided_trip_co2,
)
from cabcarbon.operators.quality import accepted_values, not_null, run_checks
from cabcarbon.period import Period
from cabcarbon.queries.cleaning import drop_nonpositive_distance
from tests.builders import build_factors_df, trip, build_trips_df, write_dataset

# Maps each case name to a trip and the cleaning rules it violates (None if valid).
CASES = {
    "ordinary": (trip(), None),
    "starts before the period": (trip("2014-12-31 23:50"), "year_range"),
    "ends after the period": (trip("2024-12-31 23:50"), "year_range"),
    "no pickup, late drop-off": (
        trip(None, dropoff_ts=datetime(2025, 1, 1)),
        "year_range",
    ),
    "no pickup": (trip(None), None),
    "no drop-off": (trip(seconds=None), None),
    "no passengers": (trip(passenger_count=0), "zero_passengers"),
    "unknown passengers": (trip(passenger_count=None), "zero_passengers"),
    "negative passengers": (trip(passenger_count=-1), None),
    "zero miles": (trip(trip_distance=0.0), "nonpositive_distance"),
    "negative miles": (trip(trip_distance=-1.0), "nonpositive_distance"),
    "exactly 100 miles": (trip(trip_distance=100.0), None),
    "over 100 miles": (trip(trip_distance=100.01), "excess_distance"),
    "NaN miles": (trip(trip_distance=math.nan), "excess_distance"),
    "unknown miles": (trip(trip_distance=None), None),
    "ends before it starts": (trip(seconds=-1), "negative_duration"),
    "takes no time": (trip(seconds=0), None),
    "exactly a day": (trip(seconds=86_400), None),
    "a day over a clock change": (trip("2024-11-02 12:00", 86_400), None),
    "a microsecond over a day": (trip(seconds=86_400.000001), "excess_duration"),
    "two faults": (
        trip(passenger_count=0, trip_distance=0.0),
        "zero_passengers,nonpositive_distance",
    ),
}


@pytest.fixture(scope="module")
def rows(spark):
    labeled_trips = [
        row | {"store_and_fwd_flag": name} for name, (row, _) in CASES.items()
    ]
    return build_trips_df(spark, labeled_trips)


def test_keeps_valid_rows_and_tags_rejected_rows_with_violated_rules(rows):
    valid_cases = {
        row.store_and_fwd_flag: None for row in cleaning.clean_trips(rows).collect()
    }
    rejected_rows = cleaning.get_rejected_trips(rows).collect()
    assert len(valid_cases) + len(rejected_rows) == len(CASES)
    actual = valid_cases | {
        row.store_and_fwd_flag: row.broken_rules for row in rejected_rows
    }
    assert actual == {
        name: violated_rules for name, (_, violated_rules) in CASES.items()
    }
    assert all(
        row.first_rule == row.broken_rules.split(",")[0] for row in rejected_rows
    )


def test_funnel_counts_each_row_under_first_violated_rule_only(rows):
    assert [tuple(step) for step in cleaning.cleaning_funnel(rows).collect()] == [
        (0, "start", 0, 21),
        (1, "year_range", 3, 18),
        (2, "zero_passengers", 3, 15),
        (3, "nonpositive_distance", 2, 13),
        (4, "excess_distance", 2, 11),
        (5, "negative_duration", 1, 10),
        (6, "excess_duration", 1, 9),
    ]


def test_verify_clean_counts_violations_per_rule_and_passes_after_cleaning(rows):
    before = cleaning.verify_clean(rows).collect()
    assert [row.n_violations for row in before] == [3, 3, 3, 2, 1, 1]
    assert {row.status for row in before} == {cleaning.FAILED}
    after = cleaning.verify_clean(cleaning.clean_trips(rows)).collect()
    assert {(row.n_violations, row.status) for row in after} == {(0, cleaning.PASSED)}


def test_cleaning_thresholds_are_configurable(spark):
    rules = cleaning.build_cleaning_rules(
        period=Period.of_years(2024, 2024), max_miles=5, max_seconds=60
    )
    limits = {"seconds": 60, "trip_distance": 5.0}
    trips = [
        trip(**limits),
        trip("2023-05-01", **limits),
        trip(seconds=60),
        trip(trip_distance=5.0),
    ]
    assert cleaning.clean_trips(build_trips_df(spark, trips), rules).count() == 1


def test_parquet_predicate_pushdown_does_not_skip_nan_distance(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path, [trip(trip_distance=-1.0), trip(trip_distance=math.nan)]
    )
    assert drop_nonpositive_distance(spark, data_dir).count() == 1


def test_deduplicates_across_files_and_keeps_near_duplicates(spark):
    original = trip(trip_distance=math.nan, vendorid=None)
    near_duplicates = [
        original | {"store_and_fwd_flag": "n"},
        original | {"store_and_fwd_flag": "N"},
        # These two rows cause a hash collision because hashing skips nulls.
        original | {"extra": 0.5},
        original | {"mta_tax": 0.5},
    ]
    late_duplicate = original | {"source_month": date(2024, 7, 1)}
    trips_df = build_trips_df(
        spark, [late_duplicate, original, original, *near_duplicates]
    )
    deduped_df = drop_duplicate_trips(trips_df)
    assert sorted(row.n_copies for row in deduped_df.collect()) == [1, 1, 1, 1, 3]
    assert {row.source_month for row in deduped_df.collect()} == {date(2024, 6, 1)}
    assert (count_duplicates(trips_df), count_duplicates(deduped_df)) == (2, 0)


@pytest.mark.parametrize("max_broadcast_rows", [0, 100])
def test_each_trip_is_voided_at_most_once(spark, monkeypatch, max_broadcast_rows):
    monkeypatch.setattr("cabcarbon.frames.MAX_BROADCAST_ROWS", max_broadcast_rows)
    base_trip = trip(vendorid=None)
    amounts = [30.0, -30.0, -30.0, -12.0, 11.0]
    trips_df = build_trips_df(
        spark, [base_trip | {"total_amount": amount} for amount in amounts]
    )
    (summary,) = summarize_voided_trip_co2(trips_df, build_factors_df(spark)).collect()
    assert (summary.n_reversals, summary.n_paired, summary.double_counted_co2_kg) == (
        3,
        1,
        3.8,
    )


def test_checks_count_failures_and_nulls_fail_only_not_null(spark):
    trips_df = build_trips_df(
        spark, [trip(taxi_type=name) for name in ("YELLOW", "yellow", "BLUE", None)]
    )
    checks = [
        *not_null("taxi_type", "pickup_ts"),
        accepted_values("taxi_type", ["YELLOW"]),
    ]
    assert [tuple(result) for result in run_checks(trips_df, checks).collect()] == [
        ("taxi_type", "not_null", 1, False),
        ("pickup_ts", "not_null", 0, True),
        ("taxi_type", "accepted_values", 2, False),
    ]


def test_deduplication_bounds_distinct_trips_per_partition_under_skew(
    spark, monkeypatch
):
    monkeypatch.setattr(
        "cabcarbon.operators.duplicates.ROWS_PER_TASK", 200, raising=False
    )
    trips = [trip(tip_amount=float(i)) for i in range(6_000)]
    trips_df = build_trips_df(
        spark, trips + trips[:5] + [trip(tip_amount=None)] * 900
    ).coalesce(1)
    deduped_rows = (
        drop_duplicate_trips(trips_df)
        .select("n_copies", F.spark_partition_id())
        .collect()
    )
    assert Counter(n_copies for n_copies, _ in deduped_rows) == {1: 5_995, 2: 5, 900: 1}
    assert (
        max(Counter(partition_id for _, partition_id in deduped_rows).values()) <= 300
    )
    assert count_duplicates(trips_df) == 904
