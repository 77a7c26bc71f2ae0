"""Helpers for creating, unioning and joining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabcarbon.sql_text import identifier, string

# Tables checked against this limit have only a few fixed-width columns, so this is tens of MB.
MAX_BROADCAST_ROWS = 500_000
_N_SALTS = 64


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicate rows."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)


def union_with_labels(
    label_column: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    """Union the DataFrames, adding each one's label as the first column."""
    return union_all(
        df.selectExpr(f"{string(label)} AS {identifier(label_column)}", "*")
        for label, df in dfs_by_label.items()
    )


def collect_distinct_months(df: DataFrame, column: str) -> list[date]:
    """Return the sorted, distinct non-null months. A period has few, so collecting is safe."""
    return sorted(month for (month,) in df.select(column).distinct().collect() if month)


def can_broadcast(n_rows: int) -> bool:
    return n_rows <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if ``n_rows`` is within the limit; otherwise return ``df`` as is."""
    return F.broadcast(df) if can_broadcast(n_rows) else df


def join_lookup_table(
    df: DataFrame,
    lookup: DataFrame,
    n_lookup_rows: int,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a large DataFrame with potentially skewed join keys to a lookup table.

    A lookup too large to broadcast is replicated for a salted join, spreading hot keys over tasks.
    """
    if can_broadcast(n_lookup_rows):
        return df.join(F.broadcast(lookup), list(keys), how)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*df.columns), F.lit(_N_SALTS)))
    replicated_lookup = lookup.withColumn(
        "_salt", F.expr(f"explode(sequence(0L, {_N_SALTS - 1}))")
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few tuples, using Arrow to avoid starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    columns = {name: [row[i] for row in rows] for i, name in enumerate(schema.names)}
    return spark.createDataFrame(pa.table(columns), schema)
