import logging
from dataclasses import replace
from datetime import date, datetime

import pytest

from cabcarbon import cli
from cabcarbon.operators.facts import enrich_trips
from cabcarbon.period import Period
from cabcarbon.plans import analyze, clean, end_to_end, transform
from cabcarbon.plans.dataset import TripDataset
from cabcarbon.plans.end_to_end import (
    Settings,
    refresh,
    run_all,
    run_stage,
    summarize_files,
)
from cabcarbon.plans.load import LOOKUP_TABLE
from cabcarbon.schema import GREEN, YELLOW
from cabcarbon.sources.warehouse import MissingTableError, Warehouse
from cabcarbon.streaming.summaries import TOP_TRIPS_TABLE
from tests.builders import (
    build_factors_df,
    list_parquet_files,
    get_table_path,
    trip,
    build_trips_df,
    write_dataset,
    write_monthly_file,
)
from tests.compare import assert_same_rows

EXPECTED_RECONCILIATION = [
    ("GREEN", 1, 0, 0, 0, None, None),
    ("YELLOW", 5, 4, 3, 3, 15.2, 7.6),
]


@pytest.fixture
def settings(tmp_path):
    source_dir = tmp_path / "source"
    write_monthly_file(
        source_dir, "2024-06", [trip(), trip(), trip(None), trip(passenger_count=0)]
    )
    write_monthly_file(
        source_dir, "2024-07", [trip("2024-07-07 22:00", trip_distance=20.0)]
    )
    write_monthly_file(source_dir, "2024-06", [trip(trip_distance=0.0)], GREEN)
    (source_dir / "vehicle_emissions.csv").write_text(
        "vehicle_type,co2_grams_per_mile\nyellow cab,380\ngreen cab,350\n"
    )
    return Settings(
        str(source_dir), Period.of_months(date(2024, 6, 1), date(2024, 8, 1))
    )


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, warehouse, settings, monkeypatch, caplog
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    settings = replace(settings, drop_raw=True)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(end_to_end, "run_transform", raise_interrupt)
        run_all(warehouse, settings)

    reopened = Warehouse(
        spark.newSession(), warehouse.root, f"{warehouse.database}_reopened"
    )
    monkeypatch.setattr(end_to_end, "run_load", raise_interrupt)
    monkeypatch.setattr(end_to_end, "run_clean", raise_interrupt)
    with caplog.at_level(logging.INFO, "cabcarbon"):
        assert sorted(run_all(reopened, settings).collect()) == EXPECTED_RECONCILIATION

    assert not reopened.exists(YELLOW.raw_table)
    assert reopened.read(transform.TESTS_TABLE).count() == 27
    assert sorted(reopened.read(analyze.CHART_TABLE).collect()) == [
        (datetime(2024, 6, 1), None, 7.6),
        (datetime(2024, 7, 1), None, 7.6),
    ]
    assert "stg_yellow.pickup_ts fails not_null in 1 rows" in caplog.text
    assert (
        "YELLOW largest trip: 7.600 kg CO2 over 20.00 miles at 40.00 mph" in caplog.text
    )
    assert (
        "by weekday: heaviest Sun with 7.6000 kg, lightest Mon with 3.8000 kg"
        in caplog.text
    )


def test_changed_settings_rerun_only_affected_stages(warehouse, settings, monkeypatch):
    assert sorted(run_all(warehouse, settings).collect()) == EXPECTED_RECONCILIATION
    monkeypatch.delattr(end_to_end, "run_load")
    reconciliation_df = run_all(warehouse, replace(settings, drop_duplicates=True))
    assert max(reconciliation_df.collect())[1:] == pytest.approx(
        (5, 3, 2, 2, 11.4, 7.6)
    )
    assert max(warehouse.read(clean.FUNNEL_TABLE).collect()) == (
        "YELLOW",
        7,
        "duplicates",
        1,
        3,
    )


def test_incremental_run_rewrites_only_months_with_changed_files(
    warehouse, settings, tmp_path
):
    run_all(warehouse, settings)
    table_paths = [
        get_table_path(warehouse, table)
        for table in (YELLOW.raw_table, YELLOW.clean_table)
    ]
    june_files = [
        list_parquet_files(path / "source_month=2024-06-01") for path in table_paths
    ]
    write_monthly_file(tmp_path / "source", "2024-07", [])
    write_monthly_file(
        tmp_path / "source", "2024-08", [trip("2024-08-01", trip_distance=30.0)]
    )
    assert max(run_all(warehouse, settings).collect())[1:] == pytest.approx(
        (5, 4, 3, 3, 19, 11.4)
    )
    assert [
        list_parquet_files(path / "source_month=2024-06-01") for path in table_paths
    ] == june_files

    files_before_refresh = list_parquet_files(tmp_path / "warehouse")
    assert refresh(warehouse, settings) == []
    assert list_parquet_files(tmp_path / "warehouse") == files_before_refresh
    file_stats = [row[2:5] for row in sorted(summarize_files(warehouse).collect())]
    assert file_stats == [(1, 1, 0), (1, 4, 3), (2, 0, 0), (2, 1, 1)]


def test_rerun_respects_resume_from_and_drop_raw(warehouse, settings, tmp_path):
    def run_and_get_yellow_counts(**overrides):
        return max(
            run_all(warehouse, replace(settings, drop_raw=True, **overrides)).collect()
        )[1:3]

    run_all(warehouse, settings)
    assert run_and_get_yellow_counts() == (5, 4)
    assert not list_parquet_files(tmp_path / "warehouse" / YELLOW.raw_table)
    write_monthly_file(tmp_path / "source", "2024-07", [trip("2024-07-01")] * 2)
    write_monthly_file(tmp_path / "source", "2024-08", [trip("2024-08-01")])
    assert run_and_get_yellow_counts(resume_from={YELLOW: date(2024, 8, 1)}) == (6, 5)
    assert not warehouse.exists(YELLOW.raw_table)
    assert run_and_get_yellow_counts(drop_duplicates=True) == (7, 4)


def test_failed_clean_preserves_rows_and_leaves_month_pending(
    warehouse, settings, tmp_path, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    july = date(2024, 7, 1)
    run_stage(warehouse, "load", settings)
    clean.run_clean(warehouse)
    write_monthly_file(tmp_path / "source", "2024-07", [trip(passenger_count=0)] * 2)
    run_stage(
        warehouse, "load", replace(settings, resume_from={YELLOW: july, GREEN: july})
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(warehouse, "replace_months", raise_interrupt)
        clean.run_clean(warehouse)
    assert warehouse.read(YELLOW.clean_table).count() == 4

    report = clean.run_clean(warehouse)
    assert report.months == {YELLOW: [july], GREEN: []}
    removals = report.funnel.where("n_removed > 0").collect()
    assert removals == [("YELLOW", 2, "zero_passengers", 2, 0)]
    assert warehouse.read(YELLOW.clean_table).count() == 3


def test_views_persist_across_sessions_and_are_isolated_per_warehouse(
    spark, tmp_path, odd_data
):
    data = TripDataset(spark, odd_data)
    first_warehouse, second_warehouse = (
        Warehouse(spark, str(tmp_path / name)) for name in ("first", "second")
    )
    for warehouse in (first_warehouse, second_warehouse):
        tables = {
            service.clean_table: df for service, df in data.clean_tables().items()
        }
        warehouse.replace_tables(tables | {LOOKUP_TABLE: build_factors_df(spark)})
        transform.publish_persistent_views(warehouse)
    second_warehouse.replace_table(LOOKUP_TABLE, build_factors_df(spark, green=700.0))

    for warehouse in (first_warehouse, second_warehouse):
        session = spark.newSession()
        database = f"{warehouse.database}_later"
        Warehouse.open(session, warehouse.root, database)
        expected = enrich_trips(data.trips(), warehouse.read(LOOKUP_TABLE)).toArrow()
        assert_same_rows(
            session.sql(f"FROM {database}.fct_trips_enriched").toArrow(), expected
        )
        assert_same_rows(warehouse.read(transform.ENRICHED_FACT).toArrow(), expected)
    with pytest.raises(MissingTableError, match="no warehouse"):
        Warehouse.open(spark, str(tmp_path / "third"))


def test_null_metrics_are_logged_as_unknown(spark, warehouse, caplog):
    trips_df = build_trips_df(spark, [trip(trip_distance=None)])
    transform.publish_temp_view(
        "unmeasured", enrich_trips(trips_df, build_factors_df(spark))
    )
    with caplog.at_level(logging.INFO, "cabcarbon"):
        analyze.run_analysis(warehouse, fact_name="unmeasured")
    assert "largest trip: unknown kg CO2 over unknown miles" in caplog.text


def test_failed_quality_check_is_reported_and_preserves_raw_tables(
    warehouse, settings, monkeypatch
):
    run_stage(warehouse, "load", settings)
    monkeypatch.setattr(clean, "clean_trips", lambda df, _rules: df)
    assert not clean.run_clean(warehouse, drop_raw=True).passed
    assert warehouse.exists(YELLOW.raw_table)


def test_read_fact_is_case_insensitive_and_filters_by_period(spark, warehouse):
    trips_df = build_trips_df(
        spark, [trip("2023-12-31 23:59"), trip("2024-01-01"), trip("2024-01-16")]
    )
    fact_name = transform.store_enriched_fact(
        warehouse, enrich_trips(trips_df, build_factors_df(spark))
    )
    case_sensitive_session = spark.newSession()
    case_sensitive_session.conf.set("spark.sql.caseSensitive", True)
    fact_df = analyze.read_fact(
        case_sensitive_session,
        fact_name.upper(),
        Period(date(2024, 1, 1), date(2024, 1, 16)),
    )
    assert [row.pickup_ts for row in fact_df.collect()] == [datetime(2024, 1, 1)]
    with pytest.raises(MissingTableError, match="no_such_fact"):
        analyze.read_fact(spark, "no_such_fact")


def test_cli_runs_individual_stages(spark, settings, tmp_path, capsys):
    options = ["--warehouse", str(tmp_path / "tables"), "--first-month", "2024-06"]
    assert cli.main(["clean", *options]) == 1
    load_options = ["--source", settings.source_dir, "--resume-yellow", "2024-07"]
    assert cli.main(["load", *options, *load_options]) == 0
    assert "|raw_yellow_all|1|" in capsys.readouterr().out.replace(" ", "")
    assert cli.main(["clean", *options]) == 0
    assert "CLEAN PASSED" in capsys.readouterr().out


def test_reissue_propagates_to_report_on_next_run(spark, settings, tmp_path):
    warehouse_args = ["--warehouse", str(tmp_path / "tables")]
    run_args = ["run", *warehouse_args, "--source", settings.source_dir, "--store-fact"]
    data_dir = write_dataset(
        tmp_path, reissues=[trip("2024-07-08", revision=1, trip_distance=50)]
    )
    assert cli.main(run_args) == 0
    assert (
        cli.main(
            [
                "reissue",
                *warehouse_args,
                "--rows",
                f"{data_dir}/yellow_reissues.parquet",
            ]
        )
        == 0
    )
    assert cli.main(run_args) == 0
    warehouse = Warehouse(spark, warehouse_args[1])
    assert warehouse.read(transform.ENRICHED_FACT).count() == 3
    assert warehouse.read(analyze.LARGEST_TABLE).first().trip_co2_kgs == 19


def test_cli_runs_streaming_job(spark, warehouse, tmp_path):
    warehouse.replace_table(LOOKUP_TABLE, build_factors_df(spark))
    write_monthly_file(tmp_path / "inbox" / "yellow", "2024-06", [trip()])
    write_monthly_file(tmp_path / "inbox" / "green", "2024-06", [trip()], GREEN)
    input_dir = str(tmp_path / "inbox")
    assert (
        cli.main(["stream", "top", "--warehouse", warehouse.root, "--inbox", input_dir])
        == 0
    )
    assert {row.trip_co2_kgs for row in warehouse.read(TOP_TRIPS_TABLE).collect()} == {
        3.5,
        3.8,
    }


def test_cli_lists_and_runs_queries(spark, small_data, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "largest_co2_trip" in capsys.readouterr().out
    output_path = str(tmp_path / "result")
    assert (
        cli.main(
            ["query", "largest_co2_trip", "--data", small_data, "--output", output_path]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 2
