from collections import Counter

import pytest
from pyspark.sql import functions as F

from cabcarbon.frames import create_small_dataframe
from cabcarbon.llm.crowds import SkewedKeys, with_group_aggregates
from cabcarbon.llm.exact_duplicates import DeduplicationStream
from cabcarbon.llm.near_duplicates import find_near_duplicate_groups
from cabcarbon.llm.web_archive import archive_pages, read_pages
from cabcarbon.session import session_with
from tests.llm.corpus import documents, replace_words, generate_text, write_table


@pytest.fixture
def unaided(spark):
    """Return a session with adaptive skew handling and automatic broadcast joins disabled."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    return session_with(spark, settings | {"spark.sql.shuffle.partitions": "16"})


@pytest.fixture
def pairs_are_crowds(monkeypatch):
    monkeypatch.setattr("cabcarbon.llm.crowds.ROWS_PER_SALT", 1)
    monkeypatch.setattr("cabcarbon.llm.crowds.MAX_SALTS", 5)
    monkeypatch.setattr("cabcarbon.llm.crowds.MAX_CROWDS", 2)


def test_skewed_key_is_spread_across_partitions(unaided):
    skewed_df = unaided.range(300_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id div 3) AS key"
    )
    joined_df = with_group_aggregates(skewed_df, "key", F.count("*").alias("n"))
    partition_stats = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum("n"))
        .collect()
    )
    assert sum(total for _, _, total in partition_stats) == 100_000**2 + 2 * 200_000
    assert max(n_rows for _, n_rows, _ in partition_stats) < 30_000


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_regardless_of_size_estimates(
    spark, pairs_are_crowds, how
):
    left_df = spark.range(60).selectExpr("nullif(id % 6, 5) AS key", "id % 20 AS value")
    right_df = spark.range(1, 9).selectExpr("id AS key", "-id AS other")
    skewed_keys = SkewedKeys(spark.range(4).selectExpr("id", "100 - id"))
    expected = left_df.join(right_df, "key", how).collect()
    assert Counter(
        skewed_keys.join(left_df, right_df, "key", how).collect()
    ) == Counter(expected)


def test_skewed_duplicate_groups_are_compared_byte_for_byte(
    spark, pairs_are_crowds, tmp_path
):
    texts = ["aa", "ab", "ccc", "dddd", None]
    path = tmp_path / "documents.parquet"
    write_table(path, enumerate(texts * 6), doc_id="int64", text="string")
    length_digest_options = {
        "digest": lambda text: F.length(text).cast("string").cast("binary")
    }
    stream = DeduplicationStream(
        spark, str(path), str(tmp_path / "state"), **length_digest_options
    )
    stream.catch_up()
    actual = stream.decisions().select("doc_id", "keep_id", "group_size").collect()
    assert sorted(actual) == [(i, 25 + i % 5, 6) for i in range(30)]


def test_skewed_near_duplicate_clusters_form_one_group_each(spark, pairs_are_crowds):
    rows = [(i, replace_words(generate_text(i % 3, 300), [i // 6])) for i in range(60)]
    actual = find_near_duplicate_groups(
        documents(spark, rows), part_shingles=3_000
    ).collect()
    assert sorted((r.doc_id, r.component_id) for r in actual) == [
        (i, i % 3) for i in range(60)
    ]


def test_revisit_records_resolve_without_broadcasting_duplicate_payloads(
    spark, pairs_are_crowds, monkeypatch, tmp_path
):
    monkeypatch.setattr("cabcarbon.frames.MAX_BROADCAST_ROWS", 0)
    rows = [(i, None, generate_text(i % 3 if i < 12 else i, 300)) for i in range(16)]
    archive_dir = str(tmp_path / "archive")
    archive_pages(
        create_small_dataframe(spark, rows, "page_id long, url string, html string"),
        archive_dir,
    )
    actual = (
        read_pages(spark, archive_dir)
        .select("page_id", "refers_to", "content")
        .collect()
    )
    assert sorted(actual) == [
        (i, 9 + i % 3 if i < 9 else None, html) for i, _, html in rows
    ]
