"""Numeric helpers for ranking and bucketing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_GUARD_DECIMALS = 3


def round_for_comparison(value: Column | str, decimals: int) -> Column:
    """Round a sum or mean to ``decimals`` places for stable comparisons.

    Floating-point error in a sum depends on row order. Rounding with guard digits first makes
    equal totals round the same way, even when they fall exactly on a rounding midpoint.
    """
    return F.round(F.round(value, decimals + _GUARD_DECIMALS), decimals)


def magnitude_bucket(value: Column, resolution: int) -> Column:
    """Return a log-scale bucket index that is monotonically non-decreasing in ``value``.

    Relative bucket width is about ``1 / resolution``, so few buckets cover the full double range.
    """
    return F.rint(F.signum(value) * F.log1p(F.abs(value)) * resolution)
