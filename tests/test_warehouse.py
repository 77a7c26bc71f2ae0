from datetime import date

import pytest
from pyspark.sql.types import StructType

from cabcarbon.frames import create_small_dataframe
from cabcarbon.plans.clean import ReconciliationError
from cabcarbon.plans.compaction import compact_table, partition_sizes
from cabcarbon.sources.storage import Storage
from cabcarbon.sources.warehouse import MissingTableError, Warehouse
from tests.builders import list_parquet_files, get_table_path

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def rows(spark, *values):
    return create_small_dataframe(spark, values, "n int, source_month date")


@pytest.fixture
def filled(spark, warehouse):
    warehouse.replace_table(
        "t", rows(spark, (1, JANUARY), (2, FEBRUARY)), ["source_month"]
    )
    return warehouse


def test_schema_evolution_adds_columns_without_rewriting_files(spark, filled, tmp_path):
    files_before = list_parquet_files(tmp_path)
    evolved_schema = StructType.fromDDL("note string, N bigint")
    assert filled.ensure_table("t", evolved_schema) == ["note"]
    assert filled.ensure_table("t", evolved_schema) == []
    assert list_parquet_files(tmp_path) == files_before
    filled.append(
        "t",
        create_small_dataframe(
            spark, [(MARCH, "new")], "source_month date, note string"
        ),
    )
    stored_df = filled.read("t").orderBy("source_month").select("n", "note")
    assert stored_df.dtypes == [("n", "int"), ("note", "string")]
    assert stored_df.collect() == [(1, None), (2, None), (None, "new")]


def test_replace_months_clears_target_months_without_new_rows_and_preserves_others(
    spark, filled
):
    filled.replace_months("t", rows(spark, (3, MARCH)), [FEBRUARY, MARCH])
    assert sorted(filled.read("t").collect()) == [(1, JANUARY), (3, MARCH)]


def test_failed_overwrite_preserves_existing_rows(spark, filled):
    failing_df = spark.range(4, numPartitions=4).selectExpr(
        "if(id < 3, id, raise_error('made-up failure')) AS n",
        f"DATE '{JANUARY}' AS source_month",
    )
    with pytest.raises(Exception, match="made-up failure"):
        filled.replace_months("t", failing_df, [JANUARY, FEBRUARY])
    with pytest.raises(Exception, match="made-up failure"):
        filled.replace_table("t", failing_df)
    assert sorted(filled.read("t").collect()) == [(1, JANUARY), (2, FEBRUARY)]


@pytest.mark.parametrize("is_same_run", [True, False])
def test_drop_discards_all_rows_but_deletes_only_current_run_files(
    spark, filled, tmp_path, monkeypatch, is_same_run
):
    if not is_same_run:
        monkeypatch.setattr("cabcarbon.sources.storage._own_folders", set())
    old_location = filled.location("t")
    filled.drop("t")
    filled.drop("t")
    assert bool(list_parquet_files(tmp_path)) != is_same_run
    filled.ensure_table("t", rows(spark).schema, ["source_month"])
    filled.append("t", rows(spark, (3, MARCH)))
    assert filled.read("t").collect() == [(3, MARCH)]
    assert filled.leftovers() == ([] if is_same_run else [old_location])


def test_replace_table_retains_only_previous_version_for_active_readers(
    spark, warehouse
):
    reader_warehouse = Warehouse(
        spark.newSession(), warehouse.root, f"{warehouse.database}_onlooker"
    )
    previous_df = warehouse.replace_table("t", spark.range(0))
    for row_count in (1, 2, 3):
        current_df = warehouse.replace_table("t", spark.range(row_count))
        assert (previous_df.count(), reader_warehouse.read("t").count()) == (
            row_count - 1,
            row_count,
        )
        previous_df = current_df
    assert len(warehouse.leftovers()) == 1


def test_table_is_readable_after_interrupted_metadata_write(spark, filled, tmp_path):
    filled.replace_table("t", spark.range(1))
    # Simulate a truncated metadata file.
    (tmp_path / "warehouse" / "_notes" / "tables" / "t.json").write_text(
        '{"columns": "`i'
    )
    assert filled.read("t").collect() == [(0,)]


def fail_at_second_move(monkeypatch):
    original_move = Storage.move
    call_counter = iter(range(99))

    def move_or_fail(*args):
        if next(call_counter) == 1:
            raise OSError("made-up failure")
        original_move(*args)

    monkeypatch.setattr(Storage, "move", move_or_fail)


def test_append_once_is_idempotent_after_partial_failure(spark, filled, monkeypatch):
    batch_df = rows(spark, (3, JANUARY), (4, MARCH))
    fail_at_second_move(monkeypatch)
    with pytest.raises(OSError, match="made-up"):
        filled.append_once("t", batch_df, "job", 0)
    filled.append_once("t", batch_df, "job", 0)
    assert sorted(row.n for row in filled.read("t").collect()) == [1, 2, 3, 4]


@pytest.fixture
def fragmented(spark, filled):
    columns = "7 AS n", f"DATE '{JANUARY}' AS source_month"
    fragmented_df = spark.range(99, numPartitions=9).selectExpr(*columns)
    filled.append("t", fragmented_df)
    return filled


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(
    fragmented, tmp_path
):
    rows_before = sorted(fragmented.read("t").collect())
    february_files = list_parquet_files(
        get_table_path(fragmented, "t") / f"source_month={FEBRUARY}"
    )
    assert compact_table(fragmented, "t", rows_per_file=30) == 1
    compacted_files = list_parquet_files(tmp_path)
    assert compact_table(fragmented, "t", rows_per_file=30) == 0
    assert set() != february_files < compacted_files == list_parquet_files(tmp_path)
    assert (
        2
        <= min(partition_sizes(fragmented, "t").collect()).n_files
        == len(compacted_files) - 1
        <= 4
    )
    assert sorted(fragmented.read("t").collect()) == rows_before


def test_compaction_rewrites_entire_unpartitioned_table(spark, warehouse, tmp_path):
    warehouse.replace_table("t", spark.range(50, numPartitions=5))
    assert compact_table(warehouse, "t") == len(list_parquet_files(tmp_path)) == 1
    assert sorted(warehouse.read("t").collect()) == spark.range(50).collect()


def test_failed_compaction_does_not_lose_or_duplicate_rows(fragmented, monkeypatch):
    rows_before = sorted(fragmented.read("t").collect())
    original_swap = fragmented.swap_partitions

    def swap_with_missing_rows(table, df, *args, **kwargs):
        original_swap(table, df.limit(9), *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(ReconciliationError):
        patch.setattr(fragmented, "swap_partitions", swap_with_missing_rows)
        compact_table(fragmented, "t")
    fail_at_second_move(monkeypatch)
    with pytest.raises(OSError, match="made-up"):
        compact_table(fragmented, "t")
    assert sorted(fragmented.read("t").collect()) == rows_before


def test_reopened_warehouse_restores_table_state(spark, filled):
    filled.ensure_table("t", StructType.fromDDL("note string"))
    filled.clear_partition("t", {"source_month": FEBRUARY})
    filled.replace_table("gone", rows(spark, (9, MARCH)))
    filled.drop("gone")
    reopened = Warehouse(spark, filled.root, database=f"{filled.database}_reopened")
    assert reopened.read("t").collect() == [(1, None, JANUARY)]
    assert reopened.row_counts(["t", "gone"]).collect() == [("t", 1), ("gone", 0)]
    with pytest.raises(MissingTableError):
        reopened.read("gone")


def test_replace_table_overwrites_schema_and_data(spark, filled):
    assert filled.replace_table("t", spark.range(1)).collect() == [(0,)]


def test_does_not_overwrite_directories_not_owned_by_warehouse(
    spark, warehouse, tmp_path
):
    unrelated_file = tmp_path / "warehouse" / "photos" / "keep.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("not a table")
    with pytest.raises(FileExistsError):
        warehouse.replace_table("photos", spark.range(1))
    with pytest.raises(ValueError):
        warehouse.replace_table("..", spark.range(1))
    assert unrelated_file.exists()


def test_does_not_modify_catalog_tables_not_owned_by_warehouse(spark, warehouse):
    spark.range(3).write.saveAsTable(warehouse.full_name("theirs"))
    other_warehouse = Warehouse(
        spark, f"{warehouse.root}-elsewhere", warehouse.database
    )
    other_warehouse.drop("theirs")
    with pytest.raises(FileExistsError):
        other_warehouse.ensure_table("theirs", StructType.fromDDL("n int"))
    assert spark.table(warehouse.full_name("theirs")).count() == 3
