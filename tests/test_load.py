from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cabcarbon.period import Period
from cabcarbon.plans import load
from cabcarbon.plans.load_ledger import LOADED, MAX_ERROR_LENGTH
from cabcarbon.schema import YELLOW
from cabcarbon.sources.csv_files import scan_csv
from cabcarbon.sources.monthly_files import NoReadableMonthError, scan_monthly_parquet
from tests.builders import trip, write_monthly_file

LOAD_PERIOD = Period.of_months(date(2024, 1, 1), date(2024, 6, 1))


@pytest.fixture
def source(tmp_path):
    """Write monthly files with 1, 2 and 3 trips to a directory whose name needs URI escaping."""
    source_dir = tmp_path / "délivery 2015-09"
    for month in (1, 2, 3):
        write_monthly_file(
            source_dir, f"2024-0{month}", [trip(f"2024-0{month}-10")] * month
        )
    return source_dir


def run(warehouse, source, **load_options):
    manifest = load.load_service(
        warehouse, YELLOW, str(source), LOAD_PERIOD, **load_options
    ).collect()
    assert all((row.error is None) == (row.status == LOADED) for row in manifest)
    assert all(len(row.error or "") <= MAX_ERROR_LENGTH for row in manifest)
    return {row.source_month.month: (row.status, row.n_rows) for row in manifest}


def stored(warehouse, agg_expr="count(*)"):
    table = warehouse.full_name(YELLOW.raw_table)
    monthly_sql = f"SELECT month(source_month), {agg_expr} FROM {table} GROUP BY 1"
    return dict(warehouse.spark.sql(monthly_sql).collect())


def test_load_is_idempotent_and_keeps_out_of_month_rows(warehouse, source):
    write_monthly_file(
        source, "2024-02", [trip("2024-02-10"), trip("2024-01-31"), trip(None)]
    )
    for _ in range(2):
        run(warehouse, source)
        assert stored(warehouse) == {1: 1, 2: 3, 3: 3}


def test_load_handles_schema_drift_by_matching_column_names(spark, warehouse, source):
    pickup = {YELLOW.pickup: [datetime(2024, 4, 1)] * 2}
    columns_by_month = {
        "04": {
            "passenger_count": [0.6, 2.5],
            "Airport_fee": [1.75, 0.0],
            "remark": ["a", "b"],
        },
        "05": {"PASSENGER_COUNT": [4, 2**40], "airport_fee": pa.nulls(2)},
    }
    for month, columns in columns_by_month.items():
        pq.write_table(
            pa.table(columns | pickup), source / f"yellow_tripdata_2024-{month}.parquet"
        )
    run(warehouse, source)
    assert stored(warehouse, "sum(passenger_count)") == {1: 1, 2: 2, 3: 3, 4: 3, 5: 4}
    assert stored(warehouse, "sum(airport_fee)")[4] == 1.75
    scanned_df = scan_monthly_parquet(
        spark, f"{source}/{YELLOW.file_template}", YELLOW.schema()
    )
    assert scanned_df.count() == 10
    assert scanned_df.exceptAll(warehouse.read(YELLOW.raw_table)).isEmpty()


def test_corrupt_files_are_reported_and_leave_their_partitions_unchanged(
    warehouse, source
):
    run(warehouse, source)
    # Simulate corruption: plain text, a zero-byte file, and corrupt pages with a valid footer.
    write_monthly_file(source, "2024-01", []).write_text("not Parquet")
    write_monthly_file(source, "2024-04", []).write_bytes(b"")
    corrupt_path = write_monthly_file(source, "2024-05", [trip("2024-05-10")])
    corrupt_path.write_bytes(b"PAR1" + b"\xff" * 60 + corrupt_path.read_bytes()[64:])
    write_monthly_file(source, "2024-02", [])
    assert run(warehouse, source) == {
        1: ("unreadable", 0),
        2: ("loaded", 0),
        3: ("loaded", 3),
        4: ("unreadable", 0),
        5: ("unreadable", 0),
        6: ("missing", 0),
    }
    assert stored(warehouse) == {1: 1, 3: 3}


def test_incompatible_column_type_fails_only_the_affected_month(warehouse, source):
    pq.write_table(
        pa.table({"trip_distance": [[1, 2]]}), write_monthly_file(source, "2024-02", [])
    )
    assert run(warehouse, source)[2] == ("unreadable", 0)
    assert stored(warehouse) == {1: 1, 3: 3}


def test_load_casts_nanosecond_timestamps_and_other_types_and_ignores_extra_columns(
    warehouse, source
):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 999_999),
        datetime(1969, 12, 31, 23, 59, 59, 1),
    ]
    nanos = pa.array(pa.array(timestamps).cast("int64").to_numpy() * 1000 + 999)
    columns = {
        YELLOW.pickup: nanos.cast(pa.timestamp("ns")),
        YELLOW.dropoff: nanos.cast(pa.timestamp("ns", "UTC")),
        "VendorID": ["2", "x"],
        "pulocationid": pa.array([2**32 - 1, 1], pa.uint32()),
        "ratecodeid": pa.array([1, 2], pa.int8()),
        "fare_amount": [Decimal("7.25"), None],
        "seen at (UTC)": nanos.cast(pa.timestamp("ns")),
        "shift_start": pa.array([1, 2], pa.time64("ns")),
        "stops": [[{"extra": 1}], None],
    }
    pq.write_table(pa.table(columns), source / "yellow_tripdata_2024-04.parquet")
    pq.write_table(pa.table({"other": [1]}), source / "yellow_tripdata_2024-05.parquet")
    assert [run(warehouse, source)[month] for month in (4, 5)] == [
        ("loaded", 2),
        ("loaded", 1),
    ]
    april_df = warehouse.read(YELLOW.raw_table).where("month(source_month) = 4")
    assert april_df.select(*list(columns)[:6]).collect() == [
        (timestamps[0], timestamps[0], 2, 2**32 - 1, 1, 7.25),
        (timestamps[1], timestamps[1], None, 1, 2, None),
    ]


def test_single_corrupt_file_triggers_one_retry(warehouse, source, monkeypatch):
    attempts = []
    replace_months = warehouse.replace_months

    def record_attempt(table, df, months):
        attempts.append([month.month for month in months])
        replace_months(table, df, months)

    paths = {
        month: write_monthly_file(source, f"2024-0{month}", [trip()])
        for month in range(4, 9)
    }
    # Simulate a Parquet file with corrupt pages and a valid footer.
    paths[6].write_bytes(b"PAR1" + b"\xff" * 60 + paths[6].read_bytes()[64:])
    monkeypatch.setattr(warehouse, "replace_months", record_attempt)
    load.load_service(warehouse, YELLOW, str(source))
    assert attempts == [[1], [2], [3, 4], [5, 6, 7, 8], [5, 7, 8]]


def test_manifest_table_lists_every_month_after_interrupt_resume_or_service_failure(
    warehouse, source, monkeypatch
):
    def read_load_statuses():
        rows = sorted(warehouse.read(load.MANIFEST_TABLE).collect())
        assert [row.status for row in rows[:6]] == ["missing"] * 6
        return [(row.status, row.n_rows) for row in rows[6:]]

    def interrupt_after_first_write(table, df, months):
        if warehouse.partitions(table):
            raise KeyboardInterrupt
        warehouse.replace_partitions(table, df)

    (source / load.VEHICLES_FILE).write_text(
        "vehicle_type,co2_grams_per_mile\nyellow,380\n"
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(warehouse, "replace_months", interrupt_after_first_write)
        load.run_load(warehouse, str(source), LOAD_PERIOD)
    assert read_load_statuses() == [
        ("loaded", 1),
        ("pending", 0),
        ("pending", 0),
        *[("missing", 0)] * 3,
    ]
    load.run_load(
        warehouse, str(source), LOAD_PERIOD, resume_from={YELLOW: date(2024, 3, 1)}
    )
    assert read_load_statuses() == [
        ("loaded", 1),
        ("pending", 0),
        ("loaded", 3),
        *[("missing", 0)] * 3,
    ]


def test_write_failure_propagates_instead_of_marking_files_unreadable(
    warehouse, source, monkeypatch
):
    def raise_write_error(*_):
        warehouse.spark.sql("SELECT raise_error('made-up full disk')").collect()

    monkeypatch.setattr(warehouse, "replace_months", raise_write_error)
    with pytest.raises(Exception, match="made-up full disk"):
        run(warehouse, source)


def test_loads_month_from_directory_of_part_files(warehouse, source):
    for part in ("2001-01", "2002-02"):
        write_monthly_file(source / "yellow_tripdata_2024-04.parquet", part, [trip()])
    assert run(warehouse, source)[4] == ("loaded", 2)


def test_load_fails_when_no_month_is_readable(warehouse, tmp_path):
    write_monthly_file(tmp_path, "2024-01", []).write_text("not Parquet")
    with pytest.raises(NoReadableMonthError):
        run(warehouse, tmp_path)


def test_interrupted_load_keeps_completed_partitions_and_resumes(
    warehouse, source, monkeypatch
):
    replace_months = warehouse.replace_months

    def interrupt_at_march(table, df, months):
        if date(2024, 3, 1) in months:
            raise KeyboardInterrupt
        replace_months(table, df, months)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(warehouse, "replace_months", interrupt_at_march)
        run(warehouse, source, run_number=1)
    assert stored(warehouse) == {1: 1, 2: 2}

    write_monthly_file(source, "2024-01", []).write_text("never read again")
    assert 1 not in run(warehouse, source, resume_from=date(2024, 2, 1), run_number=2)
    assert stored(warehouse) == {1: 1, 2: 2, 3: 3}
    assert stored(warehouse, "max(loaded_by_run)") == {1: 1, 2: 2, 3: 2}


def test_vehicle_csv_handles_quotes_multiline_fields_and_decimal_commas(
    warehouse, tmp_path
):
    path = tmp_path / "vehicles.csv"
    path.write_text(
        "vehicle_type,fuel_type,co2_grams_per_mile\n"
        '"Coupé ""city"", yellow",petrol,300\n'
        '"van,\nYELLOW",diesel,400\n'
        'green import,diesel,"414,5"\n'
        "green cab,hybrid,250\n",
        encoding="utf-8",
    )
    lookup_df = load.load_lookup(warehouse, str(path))
    assert sorted(lookup_df.collect()) == [("green", 250.0), ("yellow", 350.0)]


def test_schema_inference_does_not_parse_malformed_rate_as_number(warehouse, tmp_path):
    path = tmp_path / "vehicles.csv"
    path.write_text("vehicle_type,co2_grams_per_mile\nyellow cab,300\nyellow van,12d\n")
    assert load.load_lookup(warehouse, str(path)).collect() == [("yellow", 300.0)]


def test_scan_csv_preserves_wall_clock_times_and_empty_strings_and_reads_in_parallel(
    spark, tmp_path
):
    path = tmp_path / "trips.csv"
    lines = [
        '2024-03-10 02:30:00.000001,""," a ""b""",1.5',
        "2024-11-03 01:30:00,,x,",
    ] * 2_000
    path.write_text("\n".join(["pickup,flag,note,miles", *lines]))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    df = scan_csv(session, str(path))
    assert sorted(df.distinct().collect()) == [
        (datetime(2024, 3, 10, 2, 30, 0, 1), "", ' a "b"', 1.5),
        (datetime(2024, 11, 3, 1, 30), None, "x", None),
    ]
    assert df.count() == 4_000
    assert df.selectExpr("spark_partition_id()").distinct().count() > 1
