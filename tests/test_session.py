from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from cabcarbon.frames import MAX_BROADCAST_ROWS, broadcast_if_small
from cabcarbon.period import Period
from cabcarbon.session import checkpoint_and_count, make_temp_path, shared_folder


def build_stub_session(master, checkpoint_dir):
    """Return a stub SparkSession with the given master and checkpoint directory."""
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_temp_paths_are_unique_and_under_checkpoint_dir():
    session = build_stub_session("yarn", "hdfs:///shared/")
    first_path = make_temp_path(session, "job")
    second_path = make_temp_path(session, "job")
    assert first_path.startswith("hdfs:///shared/job-") and first_path != second_path


def test_shared_folder_falls_back_to_local_dir_only_in_local_mode():
    assert Path(shared_folder(build_stub_session("local[2]", None))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(build_stub_session("yarn", None))


def test_checkpoint_and_count_writes_checkpoint_files(spark):
    df, row_count = checkpoint_and_count(spark.range(10).repartition(3))
    assert (
        sorted(row.id for row in df.collect())
        == list(range(row_count))
        == list(range(10))
    )
    assert any(
        Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).rglob(
            "part-*"
        )
    )


def test_broadcast_hint_applies_only_within_row_threshold(spark):
    df = spark.range(1)
    assert broadcast_if_small(df, MAX_BROADCAST_ROWS) is not df
    assert broadcast_if_small(df, MAX_BROADCAST_ROWS + 1) is df


def test_period_lists_overlapping_months_and_rejects_reversed_range():
    period = Period(date(2023, 12, 15), date(2024, 2, 1))
    assert period.months() == [date(2023, 12, 1), date(2024, 1, 1)]
    with pytest.raises(ValueError):
        Period.of_years(2024, 2023)
