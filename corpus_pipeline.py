"""Convert raw documents to token ids: language filter, deduplication, decontamination, encoding.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last only filter ``docs`` and preserve any extra columns. Empty input produces empty
output. ``sf_dir`` is the directory containing the ``documents`` and ``benchmark`` tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.llm.decontamination import drop_leaks, index_benchmark
from cabcarbon.llm.exact_duplicates import drop_exact_duplicates
from cabcarbon.llm.language import UNDETERMINED, train_language_identifier
from cabcarbon.llm.near_duplicates import drop_near_duplicates
from cabcarbon.llm.queries import load_piece_codec, read_corpus_table
from cabcarbon.session import stash

MIN_LANGUAGE_SCORE = 0.25


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on ``lang`` and drop texts that match none of its languages.

    Null texts and texts without letters are dropped. A null ``lang`` alone does not drop a row.
    If ``lang`` is always null, there are no training labels and every text with a letter is kept.
    """
    identifier = train_language_identifier(docs)
    if identifier.languages == [UNDETERMINED]:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(identifier.predict().score >= MIN_LANGUAGE_SCORE)


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest ``doc_id``. Null counts as empty."""
    return drop_exact_duplicates(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` per near-duplicate group (80% five-word shingle overlap).

    Texts without words and rows with a null id are never grouped and are always kept.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that quote or paraphrase a benchmark item. Null and empty texts are kept."""
    return drop_leaks(
        docs, index_benchmark(read_corpus_table(spark, sf_dir, "benchmark"), docs)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, token count, and whether the ids decode to the original text.

    A null text is treated as empty and encodes to just the BOS and EOS ids.
    """
    round_trip_column = load_piece_codec(spark).round_trip()
    return docs.select("doc_id", "text", round_trip_column.alias("coded")).selectExpr(
        "doc_id",
        "coded.ids",
        "bigint(size(coded.ids)) AS n_tokens",
        "coded.text = coalesce(text, '') AS round_trips",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_distinct_texts),
    ("near_dedup", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, storing each result as Parquet in the shared folder."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = stash(stage(spark, docs, sf_dir))
    return docs
