import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from cabcarbon.learning.anomalies import score_trips
from cabcarbon.learning.forecast import forecast_year
from cabcarbon.learning.level_shifts import detect_level_shifts
from cabcarbon.learning.zone_clusters import cluster_zones, build_zone_profiles
from cabcarbon.operators.facts import with_co2
from cabcarbon.operators.series import daily_co2
from cabcarbon.period import Period
from cabcarbon.plans.dataset import TripDataset
from cabcarbon.queries import learning
from cabcarbon.session import checkpoint
from tests.builders import (
    build_factors_df,
    generate_edge_case_trips,
    trip,
    build_trips_df,
    write_dataset,
)
from tests.compare import query_sql_layers

ROUTE_COLUMNS = ["pulocationid", "dolocationid"]


@pytest.fixture(params=["small_data", "medium_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def compute_median_absolute_error(actual, predicted):
    return (actual - predicted).abs().median()


def test_imputed_distances_outperform_median_baseline_on_held_out_trips(
    spark, data_dir
):
    trips_pdf = query_sql_layers("FROM trips", data_dir)
    impute_mask = trips_pdf.trip_distance.isna() | (trips_pdf.pickup_ts.dt.day % 5 == 0)
    imputed_pdf = (
        learning.impute_missing_distance(spark, data_dir).toArrow().to_pandas()
    )
    assert len(imputed_pdf) == impute_mask.sum()
    baseline_error = compute_median_absolute_error(
        imputed_pdf.trip_distance, trips_pdf.trip_distance[~impute_mask].median()
    )
    assert (
        compute_median_absolute_error(
            imputed_pdf.trip_distance, imputed_pdf.predicted_miles
        )
        <= 0.3 * baseline_error
    )


def test_predicted_co2_outperforms_median_baseline_on_known_routes(spark, data_dir):
    trips_pdf = query_sql_layers("FROM measured", data_dir)
    train_pdf = trips_pdf[trips_pdf.pickup_year < 2024]
    predictions_pdf = learning.predict_trip_co2(spark, data_dir).toArrow().to_pandas()
    assert len(predictions_pdf) == len(trips_pdf) - len(train_pdf)
    known_routes_pdf = predictions_pdf.merge(
        train_pdf.groupby(ROUTE_COLUMNS).size().loc[lambda n: n >= 5].reset_index()
    )
    baseline_error = compute_median_absolute_error(
        known_routes_pdf.trip_co2_kgs, train_pdf.trip_co2_kgs.median()
    )
    assert (
        compute_median_absolute_error(
            known_routes_pdf.trip_co2_kgs, known_routes_pdf.predicted_co2_kgs
        )
        <= 0.4 * baseline_error
    )


def test_predictions_and_scores_are_within_bounds_on_edge_cases(spark, odd_data):
    miles = learning.impute_missing_distance(spark, odd_data).toArrow()[
        "predicted_miles"
    ]
    assert all(0 < value <= 100 for value in miles.to_pylist())
    for query, column in (
        (learning.predict_trip_co2, "predicted_co2_kgs"),
        (learning.forecast_monthly_co2, "forecast_co2_kg"),
        (learning.score_anomalous_trips, "anomaly_score"),
    ):
        values = query(spark, odd_data).toArrow()[column].to_pylist()
        assert values and all(0 <= value < math.inf for value in values)


@pytest.mark.parametrize(
    ("query", "column", "is_held_out"),
    [
        (
            learning.impute_missing_distance,
            "predicted_miles",
            lambda ts: ts.day % 5 == 0,
        ),
        (learning.predict_trip_co2, "predicted_co2_kgs", lambda ts: ts.year == 2024),
        (learning.forecast_monthly_co2, "forecast_co2_kg", lambda ts: ts.year == 2024),
    ],
)
def test_held_out_distances_do_not_leak_into_training(
    spark, tmp_path, query, column, is_held_out
):
    monthly_trips = [trip(f"2023-{month:02}-02") for month in range(1, 13)]
    trips = monthly_trips + [
        t for t in generate_edge_case_trips(400, seed=6) if t["pickup_ts"]
    ]

    def get_predictions(miles):
        rows = [
            t | {"trip_distance": miles} if is_held_out(t["pickup_ts"]) else t
            for t in trips
        ]
        result_df = query(spark, write_dataset(tmp_path / str(miles), rows))
        return sorted(result_df.toArrow()[column].to_pylist())

    assert get_predictions(1.0) == pytest.approx(get_predictions(90.0))


def test_predictions_are_null_without_training_data(spark, tmp_path):
    data_dir = write_dataset(tmp_path, [trip("2024-06-05")])
    assert (
        learning.impute_missing_distance(spark, data_dir).first().predicted_miles
        is None
    )
    assert learning.predict_trip_co2(spark, data_dir).first().predicted_co2_kgs is None


def compute_baseline_error_ratio(forecasts):
    """Return total absolute forecast error relative to a seasonal naive (prior-year) baseline."""
    error = sum(abs(row.forecast_co2_kg - row.actual_co2_kg) for row in forecasts)
    return error / sum(
        abs(row.last_year_co2_kg - row.actual_co2_kg) for row in forecasts
    )


def test_final_year_forecast_includes_actual_totals_and_has_bounded_error(
    spark, data_dir
):
    monthly_co2 = (
        query_sql_layers("FROM measured", data_dir)
        .groupby(["taxi_type", "month"])
        .trip_co2_kgs.sum()
    )
    forecasts = learning.forecast_monthly_co2(spark, data_dir).collect()
    assert len(forecasts) == 24
    for row in forecasts:
        keys = [(row.taxi_type, row.month.replace(year=year)) for year in (2024, 2023)]
        assert row[2:4] == pytest.approx([monthly_co2.get(key, 0) for key in keys])
    assert compute_baseline_error_ratio(forecasts) <= 1.3


def test_forecasts_outperform_seasonal_naive_baseline_in_backtest(spark, data_dir):
    daily_df = checkpoint(daily_co2(TripDataset(spark, data_dir).measured_trips()))
    years = range(2017, 2025)
    assert (
        compute_baseline_error_ratio(
            [row for year in years for row in forecast_year(daily_df, year).collect()]
        )
        < 1
    )


@pytest.mark.parametrize("dataset", ["small_data", "odd_data"])
def test_calendar_effects_match_trip_level_least_squares(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    feature_columns = ["hour_of_day", "day_of_week", "month_of_year"]
    expected = {}
    for service, trips_pdf in query_sql_layers("FROM measured", data_dir).groupby(
        "taxi_type"
    ):
        design_matrix = pd.get_dummies(trips_pdf[feature_columns].astype(str)).to_numpy(
            float
        )
        fitted = (
            design_matrix
            @ np.linalg.pinv(design_matrix, 1e-10)
            @ trips_pdf.trip_co2_kgs.to_numpy()
        )
        for group_key, group_pdf in trips_pdf.assign(fitted=fitted).groupby(
            feature_columns
        ):
            metrics = (
                len(group_pdf),
                group_pdf.trip_co2_kgs.mean(),
                group_pdf.fitted.mean(),
            )
            expected[service, *group_key] = pytest.approx(metrics, abs=1e-9)
    actual = learning.calendar_effects_on_co2(spark, data_dir).collect()
    assert {row[:4]: row[4:] for row in actual} == expected


def test_zone_kmeans_converges_with_low_inertia(spark, data_dir):
    trips_pdf = query_sql_layers("FROM trips WHERE pulocationid IS NOT NULL", data_dir)
    counts = pd.crosstab(trips_pdf.pulocationid, trips_pdf.hour_of_day)
    counts = counts[counts.sum(axis=1) >= 20]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    clusters_pdf = learning.cluster_zone_profiles(spark, data_dir).toArrow().to_pandas()
    clusters_pdf = clusters_pdf.set_index("pulocationid").sort_index()

    assert clusters_pdf.n_trips.to_dict() == counts.sum(axis=1).to_dict()
    assert (
        clusters_pdf.peak_hour.to_dict()
        == counts.iloc[:, ::-1].idxmax(axis=1).to_dict()
    )
    centroids = profiles.groupby(clusters_pdf.cluster_id).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    np.testing.assert_array_equal(clusters_pdf.cluster_id, distances.argmin(axis=1))
    np.testing.assert_allclose(
        clusters_pdf.centre_distance, distances.min(axis=1), atol=1e-9
    )
    total_sum_of_squares = ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    assert (clusters_pdf.centre_distance**2).sum() <= 0.85 * total_sum_of_squares


@pytest.mark.parametrize("hours", [[8], [8, 8, 8, 17], [8] * 30 + [9, 10, 11]])
def test_assigns_one_cluster_per_distinct_profile_up_to_k(spark, hours):
    trips = [
        trip(f"2024-06-03 {hour:02}:00", pulocationid=zone)
        for zone, hour in enumerate(hours)
    ]
    actual = cluster_zones(
        build_zone_profiles(build_trips_df(spark, trips * 20))
    ).collect()
    assert {row.cluster_id for row in actual} == set(range(len(set(hours))))
    assert [row.centre_distance for row in actual] == pytest.approx(
        [0] * len(hours), abs=1e-9
    )


@pytest.mark.parametrize("n_copies", [0, 1_500])
def test_flags_only_injected_anomalies(spark, n_copies):
    rng = random.Random(11)

    def generate_normal_trip():
        origin = rng.randrange(6)
        destination = rng.randrange(6)
        miles = (1 + abs(origin - destination)) * rng.lognormvariate(0, 0.15)
        return trip(
            seconds=round(300 * miles * rng.lognormvariate(0, 0.2)),
            pulocationid=origin,
            dolocationid=destination,
            trip_distance=miles,
            fare_amount=(3 + 2.5 * miles) * rng.lognormvariate(0, 0.05),
        )

    anomalies = {
        "distance": {"trip_distance": 95.0},
        "duration": {"dropoff_ts": datetime(2024, 6, 4, 7)},
        "fare": {"fare_amount": 999.99},
    }
    anomalous_trips = [
        generate_normal_trip() | overrides | {"store_and_fwd_flag": name}
        for name, overrides in anomalies.items()
    ]
    null_measures_trip = trip(seconds=None, trip_distance=None, fare_amount=None)
    trips = (
        [generate_normal_trip() for _ in range(3_000)]
        + anomalous_trips
        + [null_measures_trip]
    )
    trips += [generate_normal_trip()] * n_copies
    scored = score_trips(build_trips_df(spark, trips)).collect()
    assert len(scored) == len(trips)
    flagged = [
        (row.store_and_fwd_flag, row.oddest_reading) for row in scored if row.is_suspect
    ]
    assert sorted(flagged) == [(name, name) for name in anomalies]


def test_detects_level_shifts_without_false_positives(spark):
    rng = random.Random(12)
    period = Period.of_years(2015, 2020)
    drop_date = date(2018, 3, 12)
    recovery_date = date(2019, 9, 20)
    trips = []
    for day_offset in range((period.end - period.start).days):
        day = period.start + timedelta(day_offset)
        baseline = (
            20
            * 0.85 ** (day_offset / 365)
            * (1 + 0.25 * math.sin(2 * math.pi * day_offset / 365.25))
        )
        baseline *= (1.4 if day.weekday() >= 5 else 1) * (
            9 if day_offset % 211 == 0 else 1
        )
        for service, level in (
            ("YELLOW", 0.5 if drop_date <= day < recovery_date else 1),
            ("GREEN", 1),
        ):
            if f"{day:%Y-%m}" != "2016-07":
                miles = baseline * level * rng.lognormvariate(0, 0.1)
                trips.append(
                    trip(day.isoformat(), taxi_type=service, trip_distance=miles)
                )
    co2_df = with_co2(build_trips_df(spark, trips), build_factors_df(spark))
    shifts = sorted(detect_level_shifts(co2_df, period).collect())
    assert [row.taxi_type for row in shifts] == ["YELLOW", "YELLOW"]
    assert all(
        abs((row.shift_date - day).days) <= 2
        for row, day in zip(shifts, (drop_date, recovery_date))
    )
    assert [row.level_ratio for row in shifts] == pytest.approx([0.5, 2], rel=0.15)
