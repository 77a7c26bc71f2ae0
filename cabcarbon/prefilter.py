"""Bloom-style prefilter that avoids shuffling wide rows when only a few of them are needed."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.session import checkpoint_and_count

# Maximum number of 4 KB Spark bitmaps per filter (64 MB in total).
MAX_BITMAPS = 16_384

_BITMAP_WORDS = 512
_BITMAP_BITS = 64 * _BITMAP_WORDS
_BITS_PER_KEY = 64
# XORing a bit position with this mask reverses the byte order within its 64-bit word.
_BYTE_ORDER = 0b111000


class KeyFilter:
    """Filters rows by the keys in a one-column DataFrame, using a broadcast bitmap of key hashes.

    The bitmap has no false negatives and a false positive rate under 2%. Beyond eight million keys
    its size is capped and the rate rises, which affects only performance. Null keys are ignored.
    """

    def __init__(self, keys_df: DataFrame) -> None:
        self._keys, n_keys = checkpoint_and_count(keys_df.toDF("_listed").dropna())
        self._n_bitmaps = min(
            math.ceil((n_keys + 1) * _BITS_PER_KEY / _BITMAP_BITS), MAX_BITMAPS
        )
        bitmap_id, bit_pos = self._place(F.col("_listed"))
        # An array of longs can be probed in place, whereas a binary value is copied for each row.
        word_sql = "bigint(conv(hex(substring(bytes, 8 * i + 1, 8)), 16, -10))"
        self._bitmaps = (
            self._keys.groupBy(bitmap_id.alias("_bitmap"))
            .agg(F.bitmap_construct_agg(bit_pos.bitwiseXOR(_BYTE_ORDER)).alias("bytes"))
            .selectExpr(
                "_bitmap",
                f"transform(sequence(0, {_BITMAP_WORDS - 1}), i -> {word_sql}) AS _bits",
            )
        )

    def possible(self, df: DataFrame, key: Column) -> DataFrame:
        """Return rows whose ``key`` is in the set, plus false positives. ``df`` is not shuffled."""
        return self._with_bit(df, key, 1)

    def impossible(self, df: DataFrame, key: Column) -> DataFrame:
        """Return the rows that :meth:`possible` excludes. ``df`` is not shuffled."""
        return self._with_bit(df, key, 0)

    def among(self, df: DataFrame, key: Column) -> DataFrame:
        """Return exactly the rows whose ``key`` is in the set (semi join)."""
        return self.possible(df, key).join(
            self._keys, key == self._keys._listed, "semi"
        )

    def without(self, df: DataFrame, key: Column) -> DataFrame:
        """Return exactly the rows whose ``key`` is not in the set (anti join).

        ``df`` is scanned twice, but only candidate matches are shuffled.
        """
        false_positives_df = self.possible(df, key).join(
            self._keys, key == self._keys._listed, "anti"
        )
        return self.impossible(df, key).union(false_positives_df)

    def _place(self, key: Column) -> tuple[Column, Column]:
        key_hash = F.xxhash64(key)
        return F.pmod(F.shiftright(key_hash, 32), self._n_bitmaps), F.pmod(
            key_hash, _BITMAP_BITS
        )

    def _with_bit(self, df: DataFrame, key: Column, expected_bit: int) -> DataFrame:
        bitmaps_df, (bitmap_id, bit_pos) = self._bitmaps, self._place(key)
        bit = F.zeroifnull(
            F.getbit(F.get(bitmaps_df._bits, (bit_pos / 64).cast("int")), bit_pos % 64)
        )
        joined_df = df.join(
            F.broadcast(bitmaps_df), bitmap_id == bitmaps_df._bitmap, "left"
        )
        return joined_df.where(bit == expected_bit).drop(
            bitmaps_df._bitmap, bitmaps_df._bits
        )
