"""Read and write web pages as WARC archives with payload deduplication."""

from weakref import WeakSet

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.frames import can_broadcast
from cabcarbon.llm.crowds import SkewedKeys
from cabcarbon.llm.warc_source import WarcDataSource
from cabcarbon.prefilter import KeyFilter
from cabcarbon.session import checkpoint, checkpoint_and_count, ship_package

RESPONSE, REVISIT = "response", "revisit"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADERS = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

_registered_sessions: WeakSet[SparkSession] = WeakSet()


def register_warc(spark: SparkSession) -> None:
    """Register the ``warc`` data source with a Spark session."""
    ship_package(spark)
    if spark not in _registered_sessions:
        spark.dataSource.register(WarcDataSource)
        _registered_sessions.add(spark)


def read_warc(
    spark: SparkSession, path: str, where: Column | str = "true", **options: object
) -> DataFrame:
    """Read records matching ``where``, applying header filters before decoding payloads."""
    register_warc(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", True)
    records = spark.read.load(path, "warc", pushdown=True, **options).where(where)
    # This non-deterministic filter is a pushdown barrier, so every query pushes the same filters.
    return records.where(F.spark_partition_id() >= 0)


def archive_pages(
    pages: DataFrame, archive_dir: str, min_revisit_bytes: int = 1000
) -> None:
    """Append one WARC record per row (``page_id``, ``url``, ``html``) to ``archive_dir``.

    The payload is the UTF-8 HTML, or empty if null. Among pages sharing a payload of at least
    ``min_revisit_bytes``, the highest ID is written as a response and lower IDs as revisits. All
    other rows are responses, including those with a null ID. A null URL becomes ``about:blank``.
    """
    register_warc(pages.sparkSession)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    payload_hash = F.sha2(payload, 256).alias("key")
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), payload_hash
    )
    is_revisit = F.coalesce(F.col("page_id") < F.col("original"), F.lit(False))
    records = _with_original_ids(hashed_pages, min_revisit_bytes).select(
        F.when(is_revisit, REVISIT).otherwise(RESPONSE).alias("record_type"),
        _record_id("page_id").alias("record_id"),
        F.coalesce("url", F.lit("about:blank")).alias("target_uri"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.concat(F.lit("sha1:"), F.sha1("payload")).alias("payload_digest"),
        F.when(is_revisit, _record_id("original")).alias("refers_to"),
        F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE).alias("profile"),
        F.col("page_id").alias("x_page_id"),
        F.format_string(_HTTP_HEADERS, F.length("payload"))
        .cast("binary")
        .alias("http_headers"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
    records.write.format("warc").mode("append").save(archive_dir)


def _with_original_ids(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``original``, the highest page ID for each shared payload of at least ``min_bytes``."""
    duplicates, n_duplicates = checkpoint_and_count(
        pages.where(F.length("payload") >= min_bytes)
        .groupBy("key")
        .agg(
            *map(
                F.expr,
                ["max(page_id) AS original", "min(page_id) AS lowest", "count(*) AS n"],
            )
        )
        .where("lowest < original")
    )
    originals = duplicates.select("key", "original")
    if can_broadcast(n_duplicates):
        return pages.join(F.broadcast(originals), "key", "left")
    key_filter = KeyFilter(duplicates.select("key"))
    key = F.col("key")
    skewed_keys = SkewedKeys(duplicates.select("key", "n"))
    joined = skewed_keys.join(key_filter.possible(pages, key), originals, "key", "left")
    return joined.unionByName(
        key_filter.impossible(pages, key), allowMissingColumns=True
    )


def _record_id(page_id_col: str) -> Column:
    """Build a UUID from the page ID and payload hash, so a revisit can derive its response's ID."""
    digest = F.md5(F.concat_ws(":", page_id_col, "key"))
    pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(digest, pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def read_pages(
    spark: SparkSession, archive_dir: str, content: Column | None = None
) -> DataFrame:
    """Read the pages in an archive, resolving each revisit to its response's payload.

    Args:
        content: expression over ``payload``, defaulting to the HTML string. Its result is shuffled
            instead of the raw payload.

    Returns:
        ``page_id``, ``url``, ``record_type``, ``content`` and, for revisits, ``refers_to`` (the
        response's page ID). The last two are null if that response is missing from the archive.
    """
    register_warc(spark)
    content = F.col("payload").cast("string") if content is None else content
    page_cols = [
        F.col("x_page_id").cast("long").alias("page_id"),
        F.col("target_uri").alias("url"),
    ]

    def read_records(record_type: str) -> DataFrame:
        options = {"headers": "X-Page-Id", "payloads": record_type == RESPONSE}
        return read_warc(
            spark, archive_dir, F.col("record_type") == record_type, **options
        )

    responses = read_records(RESPONSE).select(
        *page_cols, "record_type", content.alias("content"), "record_id"
    )
    revisits = checkpoint(
        read_records(REVISIT).select(
            *page_cols, "record_type", F.col("refers_to").alias("record_id")
        )
    )
    originals = (
        KeyFilter(revisits.select("record_id"))
        .possible(responses, F.col("record_id"))
        .select("record_id", "content", F.col("page_id").alias("refers_to"))
        .dropDuplicates(["record_id"])
    )
    skewed_keys = SkewedKeys(revisits.groupBy("record_id").count())
    resolved = skewed_keys.join(revisits, checkpoint(originals), "record_id", "left")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("record_id")
