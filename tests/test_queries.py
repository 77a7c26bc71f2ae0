"""Compare each query with its reference SQL on typical, edge-case and empty datasets."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from cabcarbon.cli import get_available_queries
from tests.builders import generate_edge_case_trips, write_dataset
from tests.compare import assert_matches_sql, assert_same_rows, run_sql

QUERIES = get_available_queries()
SQL_BY_QUERY_NAME = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module", params=["small_data", "odd_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, data_dir, request):
    """Yield a future per selected query. The tables are small enough to query concurrently."""
    selected_query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]

    def run_query(name):
        return QUERIES[name](spark.newSession(), data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_query, name)
        for name in dict.fromkeys(selected_query_names)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_BY_QUERY_NAME)
def test_query_matches_its_sql(results, data_dir, name):
    assert_same_rows(results[name].result(), run_sql(SQL_BY_QUERY_NAME[name], data_dir))


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - SQL_BY_QUERY_NAME.keys()))
def test_query_without_sql_returns_no_rows_for_empty_input(spark, empty_data, name):
    assert QUERIES[name](spark, empty_data).collect() == []


@pytest.mark.parametrize(
    "name",
    [
        "emissions_report",
        "co2_concentration",
        "monthly_co2_year_over_year",
        "zone_co2_totals",
    ],
)
@pytest.mark.parametrize("rate", ["0", "-120"])
def test_query_with_missing_and_non_positive_emission_factors(
    spark, tmp_path, name, rate
):
    vehicles = [("green pod", rate, 2020)]
    data_dir = write_dataset(
        tmp_path,
        generate_edge_case_trips(50, seed=4),
        generate_edge_case_trips(300, seed=5),
        (),
        vehicles,
    )
    assert_matches_sql(
        QUERIES[name](spark, data_dir), SQL_BY_QUERY_NAME[name], data_dir
    )


@pytest.mark.parametrize(
    "name",
    [
        "hour_weekday_profile",
        "route_distance_outliers",
        "reissue_diff",
        "zone_catchments",
    ],
)
def test_query_with_tables_too_large_to_broadcast(spark, odd_data, monkeypatch, name):
    monkeypatch.setattr("cabcarbon.frames.MAX_BROADCAST_ROWS", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_matches_sql(
        QUERIES[name](session, odd_data), SQL_BY_QUERY_NAME[name], odd_data
    )
