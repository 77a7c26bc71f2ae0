"""Salted joins for skewed keys, such as the digest of a heavily duplicated text.

Spark only splits skewed joins under adaptive query execution, and only in some plans. This module
salts just the hot keys, in proportion to their row counts.
"""

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.session import checkpoint

ROWS_PER_SALT = 1_000
MAX_SALTS = 4_096
# Caps the broadcast size. Any key outside the top MAX_CROWDS has a negligible share of the rows.
MAX_CROWDS = 10_000


class SkewedKeys:
    """The hot keys in ``key_counts``, whose two columns are a key and its row count.

    The counts only affect how evenly a join is partitioned. Wrong or missing counts do not change
    the result.
    """

    def __init__(self, key_counts: DataFrame) -> None:
        skewed = key_counts.toDF("key", "size").where(F.col("size") > ROWS_PER_SALT)
        top_keys = (
            skewed.select(F.xxhash64("key"), "size")
            .orderBy(F.desc("size"))
            .take(MAX_CROWDS)
        )
        self._n_salts = {
            key_hash: min(math.ceil(size / ROWS_PER_SALT), MAX_SALTS)
            for key_hash, size in top_keys
        }

    def join(
        self, df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Inner or left join ``df`` to ``lookup_df``, which has few rows per ``key``.

        Rows with a hot key are salted by a hash of all their columns, and the matching rows of
        ``lookup_df`` are replicated for each salt.
        """
        if not self._n_salts:
            return df.join(lookup_df, key, how)
        row_salt = F.pmod(F.xxhash64(*df.columns), "_n_salts")
        salted = self._with_salt(df, key, row_salt)
        replicated = self._with_salt(
            lookup_df, key, F.expr("explode(sequence(0L, _n_salts - 1))")
        )
        return salted.join(replicated, [key, "_salt"], how).drop("_salt")

    def _with_salt(self, df: DataFrame, key: str, salt: Column) -> DataFrame:
        # Pass the salt counts as a single JSON literal so that no Python worker is needed.
        payload = json.dumps(
            [{"_crowd": key_hash, "_n": n} for key_hash, n in self._n_salts.items()]
        )
        entries = F.from_json(F.lit(payload), "array<struct<_crowd: long, _n: long>>")
        hot_keys = df.sparkSession.range(1, numPartitions=1).select(F.inline(entries))
        joined = df.join(
            F.broadcast(hot_keys), F.xxhash64(key) == F.col("_crowd"), "left"
        )
        joined = joined.withColumn("_n_salts", F.coalesce("_n", F.lit(1)))
        return joined.select(*df.columns, salt.alias("_salt"))


def with_group_aggregates(
    df: DataFrame, key: str, *aggregates: Column, only: str = "true", how: str = "inner"
) -> DataFrame:
    """Compute ``aggregates`` per ``key`` and join them back to each row. Keys must not be null.

    Groups that fail the SQL predicate ``only`` are filtered out before the join.
    """
    agg_df = df.groupBy(key).agg(*aggregates, F.count("*").alias("_size"))
    agg_df = checkpoint(agg_df.where(only))
    return SkewedKeys(agg_df.select(key, "_size")).join(
        df, agg_df.drop("_size"), key, how
    )
