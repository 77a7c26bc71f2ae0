"""Data quality rules that filter out invalid trips, and reports on the rejected rows.

Filtering, counting, verification and quarantine share one ordered list of rules, which keeps
their results consistent. Each runs in a single scan without shuffling trip rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.period import DEFAULT_PERIOD, Period
from cabcarbon.sql_text import string

# Maximum distance and duration of a valid trip.
MAX_MILES = 100
MAX_SECONDS = 86_400

# Status values reported by verify_clean.
PASSED = "CLEAN PASSED"
FAILED = "CLEAN FAILED"


@dataclass(frozen=True)
class CleaningRule:
    """A named SQL predicate that valid rows satisfy. It must never evaluate to null."""

    name: str
    passes: str


def build_cleaning_rules(
    pickup_col: str = "pickup_ts",
    dropoff_col: str = "dropoff_ts",
    period: Period = DEFAULT_PERIOD,
    max_miles: float = MAX_MILES,
    max_seconds: int = MAX_SECONDS,
) -> tuple[CleaningRule, ...]:
    """Build the six cleaning rules, in the order used to attribute rejected rows.

    A null passenger count is a violation; nulls in all other columns are allowed.
    Spark sorts NaN above every number, so a NaN distance counts as excessive.
    """
    latest_dropoff = f"try_add({pickup_col}, INTERVAL {max_seconds} SECONDS)"
    return (
        CleaningRule(
            "year_range",
            " AND ".join(
                f"({c} IS NULL OR {period.contains(c)})"
                for c in (pickup_col, dropoff_col)
            ),
        ),
        CleaningRule(
            "zero_passengers", "passenger_count IS NOT NULL AND passenger_count != 0"
        ),
        # Parquet statistics exclude NaN, so without isnan, pushdown could skip row groups with NaN.
        CleaningRule(
            "nonpositive_distance",
            "trip_distance IS NULL OR trip_distance > 0 OR isnan(trip_distance)",
        ),
        CleaningRule(
            "excess_distance", f"trip_distance IS NULL OR trip_distance <= {max_miles}"
        ),
        CleaningRule(
            "negative_duration", f"coalesce({pickup_col} <= {dropoff_col}, true)"
        ),
        CleaningRule(
            "excess_duration", f"coalesce({dropoff_col} <= {latest_dropoff}, true)"
        ),
    )


DEFAULT_RULES = build_cleaning_rules()


def _passes_all_sql(rules: Sequence[CleaningRule]) -> str:
    return " AND ".join(f"({rule.passes})" for rule in rules)


def clean_trips(
    rows: DataFrame, rules: Sequence[CleaningRule] = DEFAULT_RULES
) -> DataFrame:
    """Return the rows that pass every rule, preserving all columns and duplicates."""
    return rows.where(_passes_all_sql(rules))


def first_violated_rule(rules: Sequence[CleaningRule] = DEFAULT_RULES) -> Column:
    """Return a column with the name of the first violated rule, or null for a valid row."""
    cases = " ".join(
        f"WHEN NOT ({rule.passes}) THEN {string(rule.name)}" for rule in rules
    )
    return F.expr(f"CASE {cases} END")


def get_rejected_trips(
    rows: DataFrame, rules: Sequence[CleaningRule] = DEFAULT_RULES
) -> DataFrame:
    """Return the rows :func:`clean_trips` rejects, with ``first_rule`` and all ``broken_rules``."""
    violations = ", ".join(
        f"if({rule.passes}, NULL, {string(rule.name)})" for rule in rules
    )
    return rows.where(f"NOT ({_passes_all_sql(rules)})").withColumns(
        {
            "first_rule": first_violated_rule(rules),
            "broken_rules": F.expr(f"concat_ws(',', {violations})"),
        }
    )


def count_rule_outcomes(
    rows: DataFrame, rules: Sequence[CleaningRule], *keys: str
) -> DataFrame:
    """Count rows by ``keys`` and ``broken_rules``, which lists the violations in rule order."""
    bitmask = " + ".join(
        f"if({rule.passes}, 0, {1 << bit})" for bit, rule in enumerate(rules)
    )
    names = ", ".join(string(rule.name) for rule in rules)
    violations = f"filter(array({names}), (name, place) -> getbit(bits, place) = 1) AS broken_rules"
    counts = rows.groupBy(*keys, F.expr(f"{bitmask} AS bits")).count()
    return counts.selectExpr(*keys, violations, "count AS n_rows")


def cleaning_funnel(
    rows: DataFrame, rules: Sequence[CleaningRule] = DEFAULT_RULES
) -> DataFrame:
    """Report the input count as step 0, then the rows removed and remaining after each rule.

    A row counts only against the first rule it violates. Every step appears, even for empty input.
    """
    steps = list(enumerate(rules, start=1))
    cases = " ".join(f"WHEN NOT ({rule.passes}) THEN {step}" for step, rule in steps)
    removal_counts = ", ".join(f"count_if(removed_at = {step})" for step, _ in steps)
    names = ", ".join(string(rule.name) for rule in rules)
    return (
        rows.selectExpr(f"CASE {cases} END AS removed_at")
        .selectExpr("count(*) AS n_start", f"array(0L, {removal_counts}) AS removals")
        .selectExpr("*", "posexplode(removals) AS (step, n_removed)")
        .selectExpr(
            "step",
            f"array('start', {names})[step] AS rule",
            "n_removed",
            "reduce(slice(removals, 1, step + 1), n_start, (n, gone) -> n - gone) AS n_remaining",
        )
    )


def verify_clean(
    rows: DataFrame, rules: Sequence[CleaningRule] = DEFAULT_RULES
) -> DataFrame:
    """Count each rule's violations independently and report an overall ``status``."""
    violations = ", ".join(
        f"{string(rule.name)}, count_if(NOT ({rule.passes}))" for rule in rules
    )
    return rows.selectExpr(f"map({violations}) AS violations").selectExpr(
        "explode(violations) AS (rule, n_violations)",
        f"if(array_max(map_values(violations)) = 0, {string(PASSED)}, {string(FAILED)}) AS status",
    )
