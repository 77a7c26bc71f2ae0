"""Compare streaming jobs with their batch equivalents, given late files and mid-batch failures."""

import itertools
import os
import re
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cabcarbon.operators.duplicates import (
    DEDUP_KEYS,
    fingerprint_columns,
    find_new_trips,
)
from cabcarbon.operators.facts import ENRICHED_COLUMNS
from cabcarbon.queries.shared_sql import TRIP_LAYERS_SQL
from cabcarbon.schema import GREEN, YELLOW
from cabcarbon.sources.tables import TABLE_SCHEMAS, read_table
from cabcarbon.streaming import summaries, trips
from cabcarbon.streaming.reissues import RevisedRawTable
from cabcarbon.streaming.sinks import MergedSummaryTable
from cabcarbon.streaming.sources import table_stream, trip_stream
from tests.builders import (
    build_factors_df,
    generate_edge_case_trips,
    trip,
    build_trips_df,
    build_trips_table,
    write_dataset,
)
from tests.compare import assert_matches_sql

FIRST_BATCH = {
    YELLOW: generate_edge_case_trips(200, seed=21),
    GREEN: generate_edge_case_trips(80, seed=22),
}
# Late-arriving trips for months already stored, including duplicates from the first batch.
SECOND_BATCH = {
    YELLOW: generate_edge_case_trips(100, seed=23) + FIRST_BATCH[YELLOW][:50],
    GREEN: FIRST_BATCH[YELLOW][:20],
}

_file_counter = itertools.count()


def deliver(input_dir, rows, service, table):
    input_dir.mkdir(exist_ok=True)
    path = input_dir / f"{next(_file_counter)}.parquet"
    pq.write_table(build_trips_table(rows, service, TABLE_SCHEMAS[table]), path)
    return path


def run_and_fail_after_write(monkeypatch, warehouse, method_name, table, start_query):
    """Run a job and inject a failure after it writes ``table``, before the batch is committed."""
    original_write = getattr(warehouse, method_name)

    def write_then_fail(name, *args):
        result = original_write(name, *args)
        if name == table:
            raise RuntimeError("made-up crash")
        return result

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(warehouse, method_name, write_then_fail)
        start_query().awaitTermination()


@pytest.fixture
def run(spark, warehouse, tmp_path, monkeypatch):
    """Provide a runner that feeds a job both batches and returns a table-versus-SQL assertion."""
    input_dirs = {service: tmp_path / service.colour for service in FIRST_BATCH}
    data_dir = write_dataset(
        tmp_path / "all", *(FIRST_BATCH[s] + SECOND_BATCH[s] for s in (YELLOW, GREEN))
    )

    def assert_table_matches(table, columns, expected_sql):
        stored_df = warehouse.read(table).select(*columns)
        assert_matches_sql(stored_df, f"{TRIP_LAYERS_SQL} {expected_sql}", data_dir)

    def run_job(job, *lookups, fail_after):
        def start_query():
            stream_df = trip_stream(
                spark, {service: str(path) for service, path in input_dirs.items()}
            )
            return job(stream_df, *lookups, warehouse)

        for service, rows in FIRST_BATCH.items():
            deliver(input_dirs[service], rows, service, f"{service.colour}_trips")
        start_query().awaitTermination()
        for service, rows in SECOND_BATCH.items():
            backdated_path = deliver(
                input_dirs[service], rows, service, f"{service.colour}_trips"
            )
            os.utime(backdated_path, (1e9, 1e9))
        run_and_fail_after_write(monkeypatch, warehouse, *fail_after, start_query)
        start_query().awaitTermination()
        return assert_table_matches

    return run_job


def test_enrichment_appends_each_trip_exactly_once(spark, run):
    table = trips.ENRICHED_TABLE
    assert_table_matches = run(
        trips.start_enrichment,
        build_factors_df(spark),
        fail_after=("append_once", table),
    )
    assert_table_matches(
        table, ENRICHED_COLUMNS, f"SELECT {', '.join(ENRICHED_COLUMNS)} FROM enriched"
    )


@pytest.mark.parametrize("max_broadcast_rows", [0, 1_000])
def test_deduplicates_trips_across_restarts(
    run, warehouse, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr("cabcarbon.frames.MAX_BROADCAST_ROWS", max_broadcast_rows)
    table = trips.DISTINCT_TABLE
    assert_table_matches = run(
        trips.start_deduplication, fail_after=("append_once", table)
    )
    assert_table_matches(
        table, DEDUP_KEYS, f"SELECT DISTINCT {', '.join(DEDUP_KEYS)} FROM trips"
    )
    months_df = warehouse.read(table).select("pickup_month").distinct()
    assert len(warehouse.partitions(table)) == months_df.count()


def test_deduplication_scans_only_key_columns_of_stored_trips(spark, warehouse):
    def build_fingerprinted_df(rows):
        return build_trips_df(spark, rows).select(*DEDUP_KEYS, *fingerprint_columns())

    stored_df = warehouse.replace_table(
        "stored", build_fingerprinted_df([trip(extra=1.0), trip(tip_amount=0.0)])
    )
    incoming_rows = [
        trip(extra=1.0),
        trip(tip_amount=-0.0),
        trip(mta_tax=1.0),
        trip(mta_tax=1.0),
    ]
    new_trips_df = find_new_trips(build_fingerprinted_df(incoming_rows), stored_df)
    assert [row.mta_tax for row in new_trips_df.collect()] == [1.0]
    plan = new_trips_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(
        r"ReadSchema: struct<pickup_ts:\w+,row_hash_1:bigint,row_hash_2:bigint>", plan
    )


@pytest.mark.parametrize(
    "last_write", [f"{trips.OUTCOMES_TABLE}_pending", trips.OUTCOMES_TABLE]
)
def test_rule_monitor_accounts_for_every_row(run, last_write):
    assert_table_matches = run(
        trips.start_rule_monitor, fail_after=("replace_table", last_write)
    )
    assert_table_matches(
        trips.CLEAN_TABLE, DEDUP_KEYS, f"SELECT {', '.join(DEDUP_KEYS)} FROM clean"
    )
    assert_table_matches(
        trips.QUARANTINE_TABLE,
        [*DEDUP_KEYS, "first_rule"],
        f"SELECT {', '.join(DEDUP_KEYS)}, first_rule FROM judged WHERE first_rule <> ''",
    )
    assert_table_matches(
        trips.OUTCOMES_TABLE,
        ["taxi_type", "source_month", "outcome", "n_rows", "share"],
        """SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY taxi_type, source_month) AS share
        FROM (SELECT taxi_type, source_month, if(first_rule = '', 'kept', first_rule) AS outcome,
            count(*) AS n_rows FROM judged GROUP BY ALL)""",
    )


def test_late_trips_update_monthly_totals(spark, run):
    table = summaries.MONTHLY_TABLE
    fail_after = ("replace_partitions", table)
    run(summaries.start_monthly_totals, build_factors_df(spark), fail_after=fail_after)(
        table,
        ["taxi_type", "month", "n_trips", "total_co2_kg"],
        """SELECT taxi_type, month, count(*) AS n_trips, sum(trip_co2_kgs) AS total_co2_kg
        FROM enriched GROUP BY ALL""",
    )


def test_each_trip_counts_in_two_sliding_zone_windows(spark, run):
    table = summaries.WINDOWS_TABLE
    fail_after = ("replace_partitions", table)
    run(summaries.start_zone_windows, build_factors_df(spark), fail_after=fail_after)(
        table,
        ["pulocationid", "window_start", "n_trips", "total_co2_kg"],
        """SELECT pulocationid, time_bucket('30 minutes', moment) AS window_start,
            count(*) AS n_trips, sum(trip_co2_kgs) AS total_co2_kg
        FROM (SELECT *, unnest([pickup_ts, pickup_ts - to_minutes(30)]) AS moment FROM measured)
        WHERE pulocationid IS NOT NULL GROUP BY ALL""",
    )


def test_late_trips_update_top_ten(spark, run):
    table = summaries.TOP_TRIPS_TABLE
    run(
        summaries.start_top_trips,
        build_factors_df(spark),
        fail_after=("replace_table", table),
    )(
        table,
        ["taxi_type", "pickup_ts", "trip_co2_kgs", "co2_rank"],
        """SELECT taxi_type, pickup_ts, trip_co2_kgs, row_number() OVER (
            PARTITION BY taxi_type, pickup_year ORDER BY trip_co2_kgs DESC, pickup_ts
        )::INT AS co2_rank FROM measured QUALIFY co2_rank <= 10""",
    )


def test_top_trips_prunes_candidates_before_sorting_even_when_table_is_empty(
    spark, warehouse, tmp_path, monkeypatch
):
    original_merge = MergedSummaryTable.fold_in
    candidate_counts = []

    def count_and_merge(table, batch_df, batch_id):
        candidate_counts.append(batch_df.count())
        original_merge(table, batch_df, batch_id)

    monkeypatch.setattr(MergedSummaryTable, "fold_in", count_and_merge)
    distances = [1 + i % 500 / 10 for i in range(1_500)]
    start = datetime(2024, 6, 1)
    rows = [
        trip(start + timedelta(minutes=i), trip_distance=distance)
        for i, distance in enumerate(distances)
    ]
    deliver(tmp_path / "inbox", rows, YELLOW, "yellow_trips")
    stream_df = trip_stream(spark, {YELLOW: str(tmp_path / "inbox")})
    summaries.start_top_trips(
        stream_df, build_factors_df(spark), warehouse
    ).awaitTermination()
    top_trips = warehouse.read(summaries.TOP_TRIPS_TABLE).orderBy("co2_rank").collect()
    expected = sorted(rows, key=lambda row: -row["trip_distance"])[:10]
    assert [row.pickup_ts for row in top_trips] == [
        row["pickup_ts"] for row in expected
    ]
    assert sum(candidate_counts) <= 30


def test_raw_table_keeps_latest_revisions_when_reissues_arrive_out_of_order(
    spark, warehouse, tmp_path, monkeypatch
):
    data_dir = write_dataset(
        tmp_path / "data", [trip("2024-01-05"), trip("2024-02-05")]
    )
    table = RevisedRawTable(warehouse)
    table.store_first_delivery(read_table(spark, data_dir, "yellow_trips"))
    batches = [
        [trip("2024-02-06", revision=2), trip("2024-03-01", revision=1)],
        [
            trip("2024-02-20", revision=1),
            trip("2024-03-02", revision=10, passenger_count=2.5),
        ],
        [trip("2024-02-07", revision=2), trip("2024-03-03", revision=9)],
    ]
    for batch_index, rows in enumerate(batches):
        path = deliver(tmp_path / "inbox", rows, YELLOW, "yellow_reissues")
        os.utime(path, (1e9 + batch_index, 1e9 + batch_index))

    def start_query():
        input_dir = str(tmp_path / "inbox")
        return table.follow(
            table_stream(spark, input_dir, "yellow_reissues", batch_bytes=1)
        )

    run_and_fail_after_write(
        monkeypatch, warehouse, "append_once", "live_raw_yellow_all", start_query
    )
    start_query().awaitTermination()
    stored_df = table.read().selectExpr(
        f"date({YELLOW.pickup})", "revision", "passenger_count"
    )
    assert sorted(stored_df.collect()) == [
        (date(2024, 1, 5), 0, 1),
        (date(2024, 2, 6), 2, 1),
        (date(2024, 2, 7), 2, 1),
        (date(2024, 3, 2), 10, 2),
    ]
