"""Arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

``date_trunc``, ``timestampdiff`` and ``date_format`` convert through the session time zone, which
shifts timestamps near DST transitions. These expressions are independent of the session time zone.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# A midnight before all timestamps, so elapsed time is positive and truncation always rounds down.
_EPOCH_SQL = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def to_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to seconds since 0001-01-01, truncating fractional seconds."""
    return (timestamp - F.expr(_EPOCH_SQL)).cast("long")


def to_micros(timestamp: Column) -> Column:
    """Convert a timestamp to the exact number of microseconds since 0001-01-01."""
    return ((timestamp - F.expr(_EPOCH_SQL)).cast("decimal(18, 6)") * 1_000_000).cast(
        "long"
    )


def from_micros(micros: Column) -> Column:
    """Convert microseconds back to a timestamp. Inverse of :func:`to_micros`."""
    return F.expr(_EPOCH_SQL) + micros * F.expr("INTERVAL 1 MICROSECOND")


def month_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to midnight on the first day of its month."""
    return F.trunc(timestamp, "month").cast("timestamp_ntz")


def year_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to midnight on 1 January of its year."""
    return F.trunc(timestamp, "year").cast("timestamp_ntz")


def pickup_year() -> Column:
    return F.expr("year(pickup_ts) AS pickup_year")


def pickup_month() -> Column:
    """Return the first day of the pickup month as a date."""
    return F.expr("trunc(pickup_ts, 'month') AS pickup_month")


def pickup_date() -> Column:
    return F.expr("CAST(pickup_ts AS date) AS pickup_date")


def in_months(column: str, months: Iterable[date]) -> Column:
    """Check whether a date column or SQL expression is in ``months``. Allows partition pruning."""
    date_literals = ", ".join(f"DATE '{month}'" for month in months)
    return F.expr(f"{column} IN ({date_literals})" if date_literals else "false")


def month_index(timestamp: Column | str) -> Column:
    """Return a sequential calendar month index for computing exact month differences."""
    return F.year(timestamp) * 12 + F.month(timestamp)
