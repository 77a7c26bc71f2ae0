"""Builders for test texts and tables. All prose is generated from random syllables."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.frames import create_small_dataframe

SYLLABLES = {
    "north": "ka ri to mu se na vo li pe gu".split(),
    "south": "é ach ou bré zan il qu eau dy ç".split(),
    "east": "ша ро ми ту да не ви ло ку бе".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row group digest file key n score weight shard label word sketch bucket component_id kept"
    " findings found partial payload original content stratum draw priority _metadata ids"
    " _bits _bitmap _listed match matches turn hub"
).split()


def generate_text(seed: int, n_words: int = 80, language: str = "north") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(n_words)
    )
    return " ".join(words).capitalize() + "."


def replace_words(
    text: str, positions: Iterable[int], replacement: str = "changed"
) -> str:
    words = text.split()
    for position in positions:
        words[position] = replacement
    return " ".join(words)


def build_edge_case_rows(first_id: int = 9_000) -> list[tuple[int | None, str | None]]:
    """Build rows with null, empty, blank and very long texts, a duplicate, and a null id."""
    texts = [
        None,
        "",
        " \t\n",
        "7",
        "\0 \U0001f600",
        generate_text(first_id, 170_000),
        "x" * 70_000,
    ]
    duplicate_row = (first_id - 1, generate_text(first_id + 1))
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (None, generate_text(first_id + 2)),
    ]


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("other")))


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text``, ``extra_schema`` and the conflicting columns."""
    return with_conflicting_columns(
        create_small_dataframe(
            spark, list(rows), f"doc_id long, text string{extra_schema}"
        )
    )


def write_table(path: Path, rows: Iterable[tuple], **column_types: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(column_types, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(column_types)), path)
