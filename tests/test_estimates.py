from collections import Counter

import numpy as np
import pytest

from cabcarbon.operators.estimates import stratified_sample
from cabcarbon.queries import estimates
from cabcarbon.queries.facts import union_trips
from tests.builders import trip, build_trips_df
from tests.compare import query_sql_layers


@pytest.fixture(params=["medium_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    measures_sql = (
        "SELECT *, trip_co2_kgs AS co2_kg, trip_distance AS miles FROM measured"
    )
    yearly_groups = query_sql_layers(measures_sql, data_dir).groupby(
        ["taxi_type", "pickup_year"]
    )
    actual = estimates.approx_trip_quantiles(spark, data_dir).collect()
    assert len(actual) == 9 * yearly_groups.ngroups
    for row in actual:
        values = np.sort(
            yearly_groups.get_group((row.taxi_type, row.pickup_year))[row.measure]
        )
        ranks = np.flatnonzero(np.isclose(values, row.estimate, rtol=1e-12, atol=0)) + 1
        assert row.n_trips == len(values)
        assert abs(ranks - len(values) * row.pct / 100).min() <= 0.001 * len(values) + 1


def test_approx_distinct_routes_are_within_five_percent(spark, data_dir):
    exact_pdf = query_sql_layers(
        """SELECT coalesce(taxi_type, 'ALL'),
            coalesce(strftime(month, '%Y-%m'), pickup_year::VARCHAR, 'ALL'),
            count(*), count(DISTINCT pulocationid || '>' || dolocationid)
        FROM trips WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
        GROUP BY CUBE (taxi_type), ROLLUP (pickup_year, month)""",
        data_dir,
    )
    actual = estimates.approx_distinct_routes(spark, data_dir).collect()
    assert {row[:3]: row[3] for row in actual} == {
        row[:3]: pytest.approx(row[3], rel=0.05, abs=3)
        for row in exact_pdf.itertuples(index=False)
    }


def test_sampled_total_is_within_four_standard_errors(spark, data_dir):
    co2_by_service = query_sql_layers("FROM measured", data_dir).groupby("taxi_type")[
        "trip_co2_kgs"
    ]
    actual = estimates.approx_co2_from_sample(spark, data_dir).collect()
    assert len(actual) == co2_by_service.ngroups
    for row in actual:
        co2 = co2_by_service.get_group(row.taxi_type)
        expected_std_error = 3 * np.sqrt((co2**2).sum())
        assert row.n_trips == len(co2)
        assert abs(row.n_sampled - len(co2) / 10) <= 1.5 * np.sqrt(len(co2)) + 1
        assert abs(row.estimated_co2_kg - co2.sum()) <= 4 * expected_std_error
        assert row.std_error_kg == pytest.approx(expected_std_error, rel=0.7)


def test_stratified_sample_draws_up_to_twenty_input_trips_per_stratum(spark, data_dir):
    def count_by_stratum(rows):
        return Counter((row.taxi_type, f"{row.pickup_ts:%Y-%m}") for row in rows)

    trips = union_trips(spark, data_dir).collect()
    sample = estimates.stratified_trip_sample(spark, data_dir).collect()
    assert count_by_stratum(sample) == {
        stratum: min(n, 20) for stratum, n in count_by_stratum(trips).items()
    }
    assert Counter(sample) <= Counter(trips)


def test_stratified_sample_draws_duplicates_proportionally_regardless_of_row_order(
    spark,
):
    months = [
        f"{year}-{month:02}" for year in range(2015, 2025) for month in range(1, 13)
    ]
    duplicates = [trip(f"{month}-01") for month in months for _ in range(30)]
    unique_trips = [
        trip(f"{month}-02 08:{minute:02}") for month in months for minute in range(60)
    ]
    sample = stratified_sample(
        build_trips_df(spark, duplicates + unique_trips)
    ).collect()
    reordered = stratified_sample(
        build_trips_df(spark, unique_trips + duplicates).repartition(5)
    ).collect()
    assert Counter(sample) == Counter(reordered)
    assert np.mean([row.pickup_ts.day == 1 for row in sample]) == pytest.approx(
        1 / 3, abs=0.03
    )
    minutes = [row.pickup_ts.minute for row in sample if row.pickup_ts.day == 2]
    assert np.mean(minutes) == pytest.approx(29.5, abs=1.5)
