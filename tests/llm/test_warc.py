import gzip
import io

import pytest
from pyspark.sql import functions as F

from cabcarbon.frames import create_small_dataframe
from cabcarbon.llm.warc_records import RecordReader, WarcFormatError, encode_record
from cabcarbon.llm.warc_source import WarcReader
from cabcarbon.llm.web_archive import (
    archive_pages,
    read_pages,
    read_warc,
    register_warc,
)
from tests.llm.corpus import generate_text, with_conflicting_columns

# Synthetic content blocks, including one that looks like a WARC record itself.
BLOCKS = [
    b"",
    generate_text(1, 30_000).encode(),
    b"\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    b"end",
]
MEMBERS = [
    encode_record({"WARC-Type": f"type{i}"}, block) for i, block in enumerate(BLOCKS)
]
UNCOMPRESSED_RECORDS = [gzip.decompress(member) for member in MEMBERS]
LAYOUTS = {
    "sized members": b"".join(MEMBERS),
    "members": b"".join(map(gzip.compress, UNCOMPRESSED_RECORDS)),
    "one member": gzip.compress(b"".join(UNCOMPRESSED_RECORDS)),
    "plain": b"".join(UNCOMPRESSED_RECORDS),
}


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("wanted", [(0, 1, 2, 3), (3,), (0, 2), ()])
def test_blocks_can_be_read_or_skipped(layout, wanted):
    reader = RecordReader(io.BytesIO(LAYOUTS[layout]))
    actual = [
        (headers["warc-type"], i in wanted and reader.read_block())
        for i, headers in enumerate(reader)
    ]
    assert actual == [
        (f"type{i}", i in wanted and block) for i, block in enumerate(BLOCKS)
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_truncated_file_raises_format_error(layout):
    with pytest.raises(WarcFormatError):
        list(RecordReader(io.BytesIO(LAYOUTS[layout][:9_000])))


def test_filter_pushdown_skips_decoding_excluded_payloads(spark, tmp_path):
    # Simulate corruption in the middle of a compressed block.
    corrupt_member = MEMBERS[1][:5_000] + b"\xff" * 500 + MEMBERS[1][5_500:]
    (tmp_path / "a.warc.gz").write_bytes(corrupt_member + MEMBERS[3])
    register_warc(spark)
    filtered_df = read_warc(spark, str(tmp_path), "record_type = 'type3'")
    assert [row.payload for row in filtered_df.collect()] == [b"end"]
    assert spark.read.load(str(tmp_path), "warc", payloads=False).count() == 2
    with pytest.raises(Exception, match="decompressing|WarcFormatError"):
        spark.read.load(str(tmp_path), "warc").collect()


def test_filter_pushdown_matches_sql_semantics(spark, tmp_path):
    register_warc(spark)
    rows = [
        ("response", "http://a/x", b"12"),
        ("request", None, b""),
        ("metadata", "b", b"1234"),
    ]
    records_df = create_small_dataframe(
        spark, rows, "record_type string, target_uri string, payload binary"
    )
    records_df.write.save(str(tmp_path), "warc", "append")
    for condition in (
        "target_uri IS NULL",
        "target_uri != 'b' AND target_uri LIKE 'http%'",
        "NOT (target_uri <=> 'b') AND content_length < 3",
        "record_type NOT IN ('request', NULL)",
        "record_type IN ('metadata', 'response') AND length(payload) = 4",
    ):
        actual = read_warc(spark, str(tmp_path), condition).collect()
        expected_df = records_df.withColumn(
            "content_length", F.length("payload")
        ).where(condition)
        assert {row[0] for row in actual} == {
            row[0] for row in expected_df.collect()
        }, condition


def test_dataframe_can_be_reused_with_different_filters(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(LAYOUTS["plain"])
    register_warc(spark)
    filtered_df = read_warc(spark, str(tmp_path), "content_length >= 0")
    for records_df in spark.read.load(str(tmp_path), "warc"), filtered_df:
        type1_df, type2_df = (
            records_df.where(f"record_type = 'type{i}'") for i in (1, 2)
        )
        assert (
            type1_df.count(),
            records_df.count(),
            type1_df.union(type2_df).distinct().count(),
        ) == (1, 4, 2)


def test_packs_files_into_partitions_and_skips_hidden_files(tmp_path):
    for name, size in {
        "big": 300,
        "a": 60,
        "b": 40,
        "c": 30,
        ".unfinished": 10,
    }.items():
        (tmp_path / name).write_bytes(bytes(size))
    partitions = WarcReader(str(tmp_path), [], {}, partition_bytes=100).partitions()
    file_names = [
        [path.rpartition("/")[2] for path in partition.value]
        for partition in partitions
    ]
    assert file_names == [["big"], ["a", "b"], ["c"]]


@pytest.mark.parametrize("max_broadcast_rows", [0, 1_000])
def test_pages_round_trip_through_archive(
    spark, tmp_path, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr("cabcarbon.frames.MAX_BROADCAST_ROWS", max_broadcast_rows)
    duplicate_html = "\r\n\r\n" + generate_text(1, 300, "east")
    large_html = generate_text(2, 170_000)
    expected = [
        (1, "http://a/é", "revisit", duplicate_html, 3),
        (2, "about:blank", "revisit", duplicate_html, 3),
        *[(3, "http://c", "response", duplicate_html, None)] * 2,
        (None, "http://n", "response", duplicate_html, None),
        (4, "http://d%0D%0AWARC-Type: forged", "response", large_html, None),
        (5, "", "response", "", None),
        (6, "http://f", "response", "", None),
    ]
    raw_urls = {2: None, 4: "http://d\r\nWARC-Type: forged"}
    rows = [
        (i, raw_urls.get(i, url), None if i == 5 else html)
        for i, url, _, html, _ in expected
    ]
    pages = with_conflicting_columns(
        create_small_dataframe(spark, rows, "page_id long, url string, html string")
    )
    archive_dir = tmp_path / "web archive"
    archive_pages(pages, f"file://{archive_dir}")
    actual = read_pages(spark, str(archive_dir)).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
    archive_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in archive_dir.iterdir()
    )
    assert archive_bytes.count(duplicate_html.encode()) == 3


def test_failed_write_commits_no_files(spark, tmp_path):
    register_warc(spark)
    failing_df = spark.range(4, numPartitions=4).selectExpr(
        "if(id < 3, 'http://a', raise_error('made-up failure')) AS target_uri"
    )
    with pytest.raises(Exception, match="made-up failure"):
        failing_df.write.save(str(tmp_path), "warc", "append")
    assert spark.read.load(str(tmp_path), "warc").count() == 0
