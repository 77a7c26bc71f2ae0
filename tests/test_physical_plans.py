"""Tests for physical plan properties that determine whether queries scale to large tables."""

import re

import pytest

from cabcarbon.cli import get_available_queries
from cabcarbon.learning.group_means import fit_group_means

QUERIES = get_available_queries()


def get_executed_plan(spark, query_name, data_dir):
    """Run the query and return its final physical plan as a string."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    result_df = QUERIES[query_name](session, data_dir)
    result_df.collect()
    return (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    "name",
    [
        "cleaning_funnel",
        "check_accepted_codes",
        "null_profile_by_file",
        "largest_co2_trip",
        "heavy_light_week",
        "rank_buckets_by_year",
        "monthly_co2_pivot",
        "co2_calendar_rollup",
        "daily_co2_rolling",
        "co2_concentration",
        "fleet_scenarios",
        "restate_by_model_year",
        "zone_co2_totals",
        "peak_concurrent_trips",
        "approx_distinct_routes",
        "approx_heavy_routes",
        "forecast_monthly_co2",
    ],
)
def test_trips_are_scanned_once_without_python_udfs_or_nested_loop_joins(
    spark, small_data, name
):
    plan = get_executed_plan(spark, name, small_data)
    assert sorted(re.findall(r"FileScan.*/(\w+)_trips\.parquet", plan)) == [
        "green",
        "yellow",
    ]
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan)


def test_parquet_scan_uses_predicate_pushdown_and_column_pruning(spark, small_data):
    plan = get_executed_plan(spark, "monthly_co2_totals", small_data)
    pushed_filters, read_schema = re.search(
        r"yellow_trips.*PushedFilters: (.*) ReadSchema: (.*)", plan
    ).groups()
    assert "GreaterThanOrEqual(tpep_pickup_datetime" in pushed_filters
    assert "LessThanOrEqual(trip_distance,100.0)" in pushed_filters
    assert len(read_schema.split(",")) == 4


def test_enrichment_shuffles_only_the_vehicle_lookup(spark, small_data):
    plan = get_executed_plan(spark, "build_enriched_fact", small_data)
    trips_side, _, factors_side = plan.partition("BroadcastExchange")
    assert "_trips.parquet" not in factors_side
    assert "Exchange" not in trips_side


def test_largest_co2_trip_avoids_sorting(spark, small_data):
    assert not re.search(
        r"\bSort\b", get_executed_plan(spark, "largest_co2_trip", small_data)
    )


def test_date_range_scan_of_fact_table_prunes_partitions(spark, odd_data):
    plan = get_executed_plan(spark, "scan_fact_window", odd_data)
    assert re.search(r"PartitionFilters: \[pickup_month", plan)


def test_predict_uses_salted_shuffle_join_only_for_high_cardinality_feature(
    spark, monkeypatch
):
    monkeypatch.setattr("cabcarbon.frames.MAX_BROADCAST_ROWS", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    df = session.range(2_000).selectExpr(
        "id % 24 hour", "id % 6 tariff", "id % 500 route"
    )
    model = fit_group_means(df, "double(route)", [("hour",), ("tariff",), ("route",)])
    predictions_df = model.predict(df, "guess")
    assert len(predictions_df.collect()) == 2_000
    plan = (
        predictions_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    shuffles = re.findall(r"Exchange hashpartitioning\(.*", plan)
    assert plan.count("BroadcastHashJoin") == len(shuffles) == 2
    assert all("_salt" in shuffle for shuffle in shuffles)


def test_deduplication_avoids_partial_aggregation_before_shuffle(spark, odd_data):
    plan = get_executed_plan(spark, "duplicate_co2_impact", odd_data)
    assert (
        "Aggregate" not in plan.partition("_trips.parquet")[0].rpartition("Exchange")[2]
    )
