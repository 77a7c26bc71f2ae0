"""Declarative data quality checks and source file profiling. Each runs in a single scan."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.functions.clock import month_index
from cabcarbon.period import DEFAULT_PERIOD, Period
from cabcarbon.schema import TRIP_COLUMNS
from cabcarbon.sql_text import identifier, string

# The documented values of the coded trip columns.
ACCEPTED_CODES = {
    "store_and_fwd_flag": ("Y", "N"),
    "ratecodeid": (1, 2, 3, 4, 5, 6),
    "payment_type": (1, 2, 3, 4, 5, 6),
}


@dataclass(frozen=True)
class Check:
    """A data quality check on one column, with a SQL predicate that matches failing rows."""

    column: str
    test: str
    fails: str


def not_null(*columns: str) -> list[Check]:
    return [
        Check(column, "not_null", f"{identifier(column)} IS NULL") for column in columns
    ]


def accepted_values(column: str, values: Sequence[str | int]) -> Check:
    """Build a check for an exact match in ``values``. Use :func:`not_null` to catch nulls."""
    literals = ", ".join(
        string(value) if isinstance(value, str) else str(value) for value in values
    )
    return Check(column, "accepted_values", f"{identifier(column)} NOT IN ({literals})")


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its count of failing rows. Failed checks do not raise."""
    stack_args = ", ".join(
        f"{string(check.column)}, {string(check.test)}, failures[{index}]"
        for index, check in enumerate(checks)
    )
    failure_counts = ", ".join(f"count_if({check.fails})" for check in checks)
    return (
        df.selectExpr(f"array({failure_counts}) AS failures")
        .selectExpr(
            f"stack({len(checks)}, {stack_args}) AS (column_name, test_name, n_failures)"
        )
        .selectExpr("*", "n_failures = 0 AS passed")
    )


def find_invalid_values(
    df: DataFrame,
    accepted: Mapping[str, Sequence[str | int]] = ACCEPTED_CODES,
    by: Sequence[str] = ("taxi_type",),
) -> DataFrame:
    """Count rows per ``column_name`` and ``bad_value`` for values outside the accepted lists."""
    checks = [accepted_values(column, values) for column, values in accepted.items()]
    stack_args = ", ".join(
        f"{string(c.column)}, if({c.fails}, CAST({identifier(c.column)} AS string), NULL)"
        for c in checks
    )
    return (
        df.where(" OR ".join(check.fails for check in checks))
        .select(
            *by,
            F.expr(f"stack({len(checks)}, {stack_args}) AS (column_name, bad_value)"),
        )
        .where("bad_value IS NOT NULL")
        .groupBy(*by, "column_name", "bad_value")
        .agg(F.expr("count(*) AS n_rows"))
    )


def null_profile(df: DataFrame, columns: Sequence[str] = TRIP_COLUMNS) -> DataFrame:
    """Count nulls per column and monthly file, to detect new columns or declining completeness."""
    file_keys = ["taxi_type", "source_month"]
    null_counts = [
        F.expr(f"count_if({name} IS NULL) AS {name}")
        for name in map(identifier, columns)
    ]
    return (
        df.groupBy(*file_keys)
        .agg(F.expr("count(*) AS n_rows"), *null_counts)
        .unpivot([*file_keys, "n_rows"], list(columns), "column_name", "n_null")
        .selectExpr(
            *file_keys, "column_name", "n_rows", "n_null", "n_null = n_rows AS all_null"
        )
    )


def audit_pickup_months(df: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Count each file's pickups before, in or after its source month, out of period, or null."""
    months_late = F.when(
        F.expr(period.contains("pickup_ts")),
        month_index("source_month") - month_index("pickup_ts"),
    )
    return (
        df.withColumn("months_late", months_late)
        .groupBy("taxi_type", "source_month")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count_if(pickup_ts IS NULL) AS n_no_pickup"),
            F.expr("count(pickup_ts) - count(months_late) AS n_out_of_period"),
            F.expr("count_if(months_late > 0) AS n_earlier"),
            F.expr("count_if(months_late = 0) AS n_in_month"),
            F.expr("count_if(months_late < 0) AS n_later"),
            F.expr(
                "max(months_late) FILTER (WHERE months_late > 0) AS max_months_late"
            ),
        )
    )
