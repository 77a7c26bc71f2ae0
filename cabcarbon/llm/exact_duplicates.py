"""Exact deduplication of a stream of Parquet files, using only DataFrame operations.

A RocksDB-backed streaming aggregation, without a watermark, stores the ID and *locator* (file and
row index) of the first document seen with each digest. No text is kept in the state store. When a
digest repeats, the first text is fetched by its locator and compared byte for byte, so a hash
collision never merges different texts.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabcarbon.llm.crowds import SkewedKeys, with_group_aggregates
from cabcarbon.prefilter import KeyFilter
from cabcarbon.session import checkpoint, make_temp_path, session_with
from cabcarbon.sources.storage import Storage

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STATE_STORE_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    # An open store reserves several MB of local disk however little it holds.
    f"{_STATE_STORE_PREFIX}.unloadOnCommit": "true",
}
# ``variant`` is null if the text equals the first one with its digest, otherwise the text itself.
_OCCURRENCE_SCHEMA = (
    "digest binary, doc_id long, file string, row long, first_id long, variant binary"
)
_OCCURRENCE_COLUMNS = _OCCURRENCE_SCHEMA.split()[::2]


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def row_locator_columns() -> list[Column]:
    """Return the ``file`` and ``row`` columns that identify each row of a Parquet scan."""
    return [
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    ]


def _place() -> Column:
    return F.struct("file", "row")


def _collect_file_names(df: DataFrame, file_column: str) -> list[str]:
    """Collect a column's distinct file names. The result is bounded by the source's file count."""
    return [file for (file,) in df.select(file_column).dropna().distinct().collect()]


class DeduplicationStream:
    """Deduplicates the ``doc_id`` and ``text`` of the Parquet files at ``source`` as they arrive.

    Null text is treated as empty. Files must not be moved or modified, since locators point into
    them. A new instance with the same ``state_folder`` resumes from the last checkpoint.

    Args:
        source: a folder or a single file, with the columns of ``schema``.
        files_per_batch: the maximum number of files per micro-batch.
        digest: hashes a text to a binary key. A weaker hash costs time but does not change which
            rows are kept.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        state_folder: str,
        schema: StructType | str = "doc_id long, text string",
        files_per_batch: int = 10_000,
        digest: Callable[[Column], Column] = sha256,
    ) -> None:
        self._spark = spark
        self._source = source
        self._schema = schema
        self._files_per_batch = files_per_batch
        self._digest = digest
        self._progress = f"{state_folder}/progress"
        self._sightings = f"{state_folder}/sightings"

    def catch_up(self) -> None:
        """Process all files added since the last call."""
        reader = session_with(self._spark, _STATE_STORE_CONFIG).readStream.schema(
            self._schema
        )
        # Use a glob for the last path component so that it can match a file as well as a folder.
        parent, _, name = self._source.rstrip("/").rpartition("/")
        limited_reader = reader.option("maxFilesPerTrigger", self._files_per_batch)
        docs = self._keyed(limited_reader.parquet(f"{parent or '.'}/{{{name}}}"))

        # Also aggregate by file, so that each micro-batch can identify its input files.
        text_key = F.struct("digest", F.lit(None).cast("string").alias("new_file"))
        file_key = F.struct(
            F.lit(None).cast("binary").alias("digest"), docs.file.alias("new_file")
        )
        arrival = F.struct(
            F.current_timestamp().alias("batch_time"), "file", "row", "doc_id"
        )
        state = (
            docs.select(F.inline(F.array(text_key, file_key)), arrival.alias("arrival"))
            .groupBy("digest", "new_file")
            .agg(F.min("arrival").alias("first"), F.count("*").alias("n"))
        )
        writer = state.writeStream.outputMode("update").option(
            "checkpointLocation", self._progress
        )
        writer.foreachBatch(self._record).trigger(
            availableNow=True
        ).start().awaitTermination()

    def decisions(self) -> DataFrame:
        """Return a keep/drop decision for each row processed so far.

        Among identical texts, the row with the largest ``doc_id`` is kept, with ties broken by
        locator. Null IDs sort lowest.

        Returns:
            ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest``, the row's locator, and
            ``first_id``, the ID under which its digest was first seen, which never changes.
        """
        has_output = Storage(self._spark, self._sightings).exists(self._sightings)
        df = self._spark.read.schema(_OCCURRENCE_SCHEMA).parquet(
            *[self._sightings] * has_output
        )
        df = df.withColumn("content", F.struct("digest", "variant"))
        row_key = F.struct("doc_id", "file", "row")
        aggregates = F.max(row_key).alias("keeper"), F.count("*").alias("n")
        canonical_key = F.coalesce("keeper", row_key)
        return with_group_aggregates(
            df, "content", *aggregates, only="n > 1", how="left"
        ).select(
            "doc_id",
            canonical_key.doc_id.alias("keep_id"),
            F.coalesce("n", F.lit(1)).alias("group_size"),
            (canonical_key == row_key).alias("kept"),
            "digest",
            "file",
            "row",
            "first_id",
        )

    def _keyed(self, df: DataFrame) -> DataFrame:
        text = F.coalesce("text", F.lit("")).cast("binary")
        doc_id = F.col("doc_id").cast("long")
        digest = self._digest(text).alias("digest")
        return df.select(doc_id, text.alias("text"), digest, *row_locator_columns())

    def _record(self, updates: DataFrame, batch_id: int) -> None:
        """Write one occurrence per input row. A replayed micro-batch overwrites its partition."""
        updates = checkpoint(updates).select("digest", "new_file", "n", "first.*")
        digests = updates.where(F.col("new_file").isNull()).withColumnRenamed(
            "doc_id", "first_id"
        )
        occurrences = digests.where("n = 1").withColumns(
            {"doc_id": F.col("first_id"), "variant": F.lit(None).cast("binary")}
        )
        occurrences = occurrences.select(_OCCURRENCE_COLUMNS)
        repeated = digests.where("n > 1")
        if first_files := _collect_file_names(repeated, "file"):
            verified = self._checked_hits(
                repeated, first_files, _collect_file_names(updates, "new_file")
            )
            occurrences = occurrences.unionByName(verified)
        occurrences.write.mode("overwrite").parquet(
            f"{self._sightings}/batch={batch_id}"
        )

    def _checked_hits(
        self, repeated: DataFrame, first_files: list[str], new_files: list[str]
    ) -> DataFrame:
        """Compare each batch row that has a repeated digest with that digest's first text."""
        spark = repeated.sparkSession
        storage = Storage(repeated.sparkSession, self._source)

        def read_files(uris: list[str]) -> DataFrame:
            return self._keyed(
                spark.read.schema(self._schema).parquet(*map(storage.path_of, uris))
            )

        first_docs = KeyFilter(repeated.select(_place())).possible(
            read_files(first_files), _place()
        )
        first_texts = repeated.join(
            first_docs.select("file", "row", "text"), ["file", "row"]
        ).select("digest", "first_id", F.col("text").alias("first_text"))
        docs = KeyFilter(repeated.select("digest")).possible(
            read_files(new_files), F.col("digest")
        )
        variant = F.when(F.col("text") != F.col("first_text"), F.col("text"))
        joined = SkewedKeys(repeated.select("digest", "n")).join(
            docs, first_texts, "digest"
        )
        return joined.withColumn("variant", variant).select(_OCCURRENCE_COLUMNS)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` with :class:`DeduplicationStream`, preserving all columns.

    The rows are first staged in shared storage so that they have locators.
    """
    spark = docs.sparkSession
    folder = make_temp_path(spark, "duplicates")
    # Temporarily rename the other columns so that they cannot shadow the locator columns.
    names = [
        c if c in ("doc_id", "text") else f"other_{i}"
        for i, c in enumerate(docs.columns)
    ]
    staged = docs.toDF(*names)
    staged.write.option("compression", "zstd").parquet(f"{folder}/documents")
    stream = DeduplicationStream(
        spark, f"{folder}/documents", f"{folder}/state", staged.schema
    )
    stream.catch_up()
    df = (
        spark.read.schema(staged.schema)
        .parquet(f"{folder}/documents")
        .select("*", *row_locator_columns())
    )
    duplicate_filter = KeyFilter(
        stream.decisions().where(~F.col("kept")).select(_place())
    )
    return duplicate_filter.without(df, _place()).select(names).toDF(*docs.columns)
