"""Predefined queries over a directory of corpus tables. Each takes ``(spark, data_dir)``.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html), each as ``<name>.parquet``. Constants ending in
``_SQL`` are DuckDB reference queries that the tests compare results against.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.llm.class_model import train_class_model
from cabcarbon.llm.decontamination import find_leaks, index_benchmark
from cabcarbon.llm.exact_duplicates import DeduplicationStream
from cabcarbon.llm.language import train_language_identifier
from cabcarbon.llm.licenses import train_license_classifier
from cabcarbon.llm.near_duplicates import find_near_duplicate_groups
from cabcarbon.llm.pieces import PieceCodec
from cabcarbon.llm.quality import train_quality_classifier
from cabcarbon.llm.repeats import remove_duplicate_substrings
from cabcarbon.llm.sampling import in_fold
from cabcarbon.llm.sketches import SimilarityConfig
from cabcarbon.llm.web_archive import archive_pages, read_pages
from cabcarbon.session import make_temp_path

PIECE_MODEL = "piece_bpe_32k.model"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_piece_codec(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> PieceCodec:
    """Load the 32,000-piece tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    if tokenizer_dir is None:
        tokenizer_dir = f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    return PieceCodec.load(spark, f"{tokenizer_dir}/{PIECE_MODEL}")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(2, 4)
    identifier = train_language_identifier(docs.where(~held_out))
    return docs.select("doc_id", identifier.predict().alias("found")).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence families each document declares, along with the matching paragraphs."""
    docs = read_corpus_table(spark, data_dir)
    return train_license_classifier(docs).scan(docs)


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    round_trip = load_piece_codec(spark).round_trip(packed=True)
    encoded = read_corpus_table(spark, data_dir).select(
        "doc_id", round_trip.alias("coded")
    )
    return encoded.select(
        "doc_id",
        F.expr("length(coded.ids) div 4 AS n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.text", 256).alias("decoded_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50 or more bytes that occur in earlier documents.

    Returns per-document removal counts and a digest of the remaining content.
    """
    return remove_duplicate_substrings(
        read_corpus_table(spark, data_dir), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matched item ids and maximum overlap."""
    docs = read_corpus_table(spark, data_dir)
    index_blocks = index_benchmark(
        read_corpus_table(spark, data_dir, "benchmark"), docs
    )
    return find_leaks(docs, index_blocks).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.col("matches.item_id").alias("item_ids"),
        F.zeroifnull(F.array_max("matches.overlap")).alias("overlap"),
    )


UNIGRAM_SCORES_SQL = r"""
WITH texts AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 5 = 1 AS held_out,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS t
    FROM documents
), tokens AS (
    SELECT doc_id, held_out, unnest(regexp_extract_all(t, '[^\x20\x09-\x0D]+') || ['']) AS token
    FROM texts
), counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.5::DOUBLE) / (n + 0.5::DOUBLE * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under the class-based and unigram models.

    A fifth of the documents is held out from training.
    """
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(1, 5)
    model = train_class_model(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near duplicates using an 85% Jaccard similarity threshold on three-word shingles."""
    similarity = SimilarityConfig(shingle_words=3, min_percent=85)
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir), similarity)


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
        max(page_id) OVER (PARTITION BY payload) AS original,
        payload_bytes >= 1000 AND page_id < original AS is_revisit
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
SELECT page_id, payload_bytes, payload_digest,
    if(is_revisit, 'revisit', 'response') AS record_type,
    if(is_revisit, original, NULL) AS refers_to
FROM payloads
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a WARC archive, read them back and return each page's record metadata."""
    archive_dir = make_temp_path(spark, "archive")
    archive_pages(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    size = F.length("payload").cast("long")
    digest = F.sha1("payload")
    summary = F.struct(size.alias("payload_bytes"), digest.alias("payload_digest"))
    pages = read_pages(spark, archive_dir, summary)
    return pages.select("page_id", "content.*", "record_type", "refers_to")


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW equal AS (PARTITION BY coalesce(text, ''))
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, marking the largest id in each group as kept."""
    schema = read_corpus_table(spark, data_dir).select("doc_id", "text").schema
    state_dir = make_temp_path(spark, "duplicates")
    stream = DeduplicationStream(
        spark, f"{data_dir}/documents.parquet", state_dir, schema
    )
    stream.catch_up()
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return stream.decisions().select("doc_id", "keep_id", "group_size", "kept", digest)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality, holding out a third of the labels from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(1, 3)
    labels = read_corpus_table(spark, data_dir, "labels").where(~held_out)
    score = train_quality_classifier(docs, labels).score()
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
