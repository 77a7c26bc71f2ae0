from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cabcarbon.llm.exact_duplicates import (
    DeduplicationStream,
    drop_exact_duplicates,
    sha256,
)
from tests.llm.corpus import documents, build_edge_case_rows, write_table

BATCHES = [
    [(5, "one"), (6, "two"), (7, None), (8, "one"), (20, "lone text")],
    [(1, "one"), (9, "two"), (3, ""), (4, "One"), (4, "One")],
    [(2, "two"), (None, "one"), (10, "one "), (11, "lone text")],
]


def length_only(text):
    return F.length(text).cast("string").cast("binary")


@pytest.mark.parametrize("digest", [sha256, length_only])
def test_detects_duplicates_despite_restarts_and_hash_collisions(
    spark, tmp_path, monkeypatch, digest
):
    input_dir = tmp_path / "in böx"
    state_dir = str(tmp_path / "state")
    original_record = DeduplicationStream._record

    def record_then_raise(*args):
        original_record(*args)
        raise RuntimeError("made-up crash")

    for batch_index, rows in enumerate(BATCHES):
        write_table(
            input_dir / f"{9 - batch_index}.parquet",
            rows,
            doc_id="int64",
            text="string",
        )
        stream = DeduplicationStream(spark, str(input_dir), state_dir, digest=digest)
        if batch_index == 1:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(DeduplicationStream, "_record", record_then_raise)
                stream.catch_up()
        else:
            stream.catch_up()

    decisions = stream.decisions().collect()
    assert Counter(row[:4] for row in decisions) == Counter(
        [(i, 8, 4, i == 8) for i in (5, 8, 1, None)]
        + [(i, 9, 3, i == 9) for i in (6, 9, 2)]
        + [(7, 7, 2, True), (3, 7, 2, False), (4, 4, 2, True), (4, 4, 2, False)]
        + [(20, 20, 2, True), (11, 20, 2, False), (10, 10, 1, True)]
    )
    assert {row.first_id for row in decisions if row.keep_id == 8} == {5}
    assert list((tmp_path / "state" / "progress" / "state").rglob("*.sst"))


def test_drop_exact_duplicates_preserves_all_columns(spark):
    docs = documents(spark, build_edge_case_rows() + [(1, "x" * 70_000)])
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected_df = docs.where("doc_id IS NULL OR doc_id NOT IN (1, 9000)").distinct()
    assert Counter(deduplicated_df.collect()) == Counter(expected_df.collect())


def test_empty_input_directory_produces_no_decisions(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    stream = DeduplicationStream(
        spark, str(tmp_path / "inbox"), str(tmp_path / "state")
    )
    stream.catch_up()
    assert stream.decisions().collect() == []
