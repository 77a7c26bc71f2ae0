from collections import Counter
from datetime import date, datetime

import pytest

from cabcarbon.operators.conform import standardize
from cabcarbon.operators.revisions import with_initial_revision
from cabcarbon.plans import reissues
from cabcarbon.plans.dataset import TripDataset
from cabcarbon.plans.load import load_service
from cabcarbon.plans.monthly_totals import TOTALS_TABLE, MonthlyTotals
from cabcarbon.schema import REVISION, SOURCE_MONTH, YELLOW
from tests.builders import (
    list_parquet_files,
    generate_edge_case_reissues,
    generate_edge_case_trips,
    get_table_path,
    trip,
    write_dataset,
    write_monthly_file,
)

JANUARY, FEBRUARY, MARCH, APRIL, MAY = (date(2024, month, 1) for month in range(1, 6))


@pytest.fixture
def data(spark, tmp_path):
    """February's file contains the only March trip; revision 2 replaces it with an April trip."""
    initial_trips = [
        trip("2024-01-05"),
        trip("2024-02-05"),
        trip("2024-03-05", source_month=FEBRUARY),
    ]
    reissued_trips = [
        trip("2024-02-05", revision=1),
        trip("2024-02-05", revision=2, trip_distance=20.0),
        trip("2024-04-05", revision=2, source_month=FEBRUARY),
        trip("2024-05-05", revision=1, passenger_count=0.5),
    ]
    data_dir = write_dataset(
        tmp_path / "data", [*initial_trips, trip("2024-05-05")], reissues=reissued_trips
    )
    return TripDataset(spark, data_dir)


def test_only_newer_revisions_are_written(warehouse, data):
    reissues.store_first_delivery(warehouse, data.raw(YELLOW))
    table_path = get_table_path(warehouse, YELLOW.raw_table)
    january_files = list_parquet_files(table_path / f"source_month={JANUARY}")
    assert reissues.replace_reissued_months(warehouse, data.reissues()) == [
        FEBRUARY,
        MAY,
    ]
    files_after_replace = list_parquet_files(table_path)
    assert january_files and january_files < files_after_replace

    assert reissues.replace_reissued_months(warehouse, data.reissues()) == []
    assert (
        reissues.replace_reissued_months(
            warehouse, data.reissues().where("revision = 1")
        )
        == []
    )
    assert list_parquet_files(table_path) == files_after_replace


def test_reissues_apply_to_table_written_by_load_stage(warehouse, data, tmp_path):
    for month in ("2024-01", "2024-02"):
        write_monthly_file(tmp_path / "source", month, [trip(f"{month}-05")])
    load_service(warehouse, YELLOW, str(tmp_path / "source"))
    reissues.replace_reissued_months(warehouse, data.reissues())
    revision_counts_df = (
        reissues.read_raw_with_revisions(warehouse)
        .groupBy("source_month", "revision")
        .count()
    )
    assert sorted(revision_counts_df.collect()) == [
        (JANUARY, 0, 1),
        (FEBRUARY, 2, 2),
        (MAY, 1, 1),
    ]


def test_reload_matches_applying_files_sequentially(spark, warehouse, tmp_path):
    # The last file contains only an out-of-month trip, which the reload deletes.
    initial_trips = generate_edge_case_trips(300, seed=8) + [
        trip("2016-02-10", source_month=date(2020, 1, 1))
    ]
    reissued_trips = generate_edge_case_reissues(initial_trips, seed=9)
    data = TripDataset(
        spark, write_dataset(tmp_path / "data", initial_trips, reissues=reissued_trips)
    )
    reissues.store_first_delivery(warehouse, data.raw(YELLOW))
    reissues.reload_by_pickup_month(warehouse, data.reissues())

    def to_comparison_rows(trips):
        return [
            (t["source_month"], t.get("revision", 0), t["pickup_ts"]) for t in trips
        ]

    expected, incoming = to_comparison_rows(initial_trips), to_comparison_rows(
        reissued_trips
    )
    for month, revision in sorted({row[:2] for row in incoming}):
        expected = [
            row
            for row in expected
            if not row[2] or row[2].date().replace(day=1) != month
        ]
        expected += [row for row in incoming if row[:2] == (month, revision)]
    stored_df = reissues.read_raw_with_revisions(warehouse).select(
        "source_month", "revision", YELLOW.pickup
    )
    assert Counter(map(tuple, stored_df.collect())) == Counter(expected)


def test_monthly_totals_apply_upserts_and_deletes_after_interruption(
    warehouse, data, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    initial_df, reissued_df = (
        standardize(df, YELLOW, SOURCE_MONTH, REVISION)
        for df in (with_initial_revision(data.raw(YELLOW)), data.reissues())
    )
    totals = MonthlyTotals(warehouse, data.rates())
    totals.rebuild(initial_df)
    january_partition = (
        get_table_path(warehouse, TOTALS_TABLE) / f"pickup_month={JANUARY}"
    )
    january_files = list_parquet_files(january_partition)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(warehouse, "append", raise_interrupt)
        totals.apply(reissued_df)

    assert totals.apply(reissued_df) == [FEBRUARY, MARCH, APRIL, MAY]
    assert totals.apply(reissued_df) == []
    assert sorted(totals.read().collect()) == [
        (datetime(2024, 1, 1), 1, 3.8),
        (datetime(2024, 2, 1), 1, 7.6),
        (datetime(2024, 4, 1), 1, 3.8),
    ]
    assert list_parquet_files(january_partition) == january_files != set()
