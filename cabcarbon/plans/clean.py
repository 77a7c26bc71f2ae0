"""The clean stage, plus jobs that quarantine rejected rows and deduplicate trips.

Clean tables are partitioned like the raw ones. The warehouse records a fingerprint of the raw
files behind each cleaned month, so later runs incrementally clean only the months that changed.
"""

import logging
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import accumulate
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField

from cabcarbon.frames import create_small_dataframe
from cabcarbon.functions.clock import in_months
from cabcarbon.operators.cleaning import (
    DEFAULT_RULES,
    FAILED,
    PASSED,
    CleaningRule,
    clean_trips,
    build_cleaning_rules,
    get_rejected_trips,
    count_rule_outcomes,
)
from cabcarbon.operators.conform import conform_schema
from cabcarbon.operators.duplicates import count_duplicates, drop_duplicate_trips
from cabcarbon.period import DEFAULT_PERIOD, Period
from cabcarbon.plans.load_ledger import LoadLedger
from cabcarbon.schema import SERVICES, SOURCE_MONTH, Service
from cabcarbon.session import run_concurrently
from cabcarbon.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FUNNEL_TABLE = "cleaning_funnel"
CHECKLIST_TABLE = "cleaning_checklist"
QUARANTINE_TABLE = "quarantined_trips"
KEPT_TABLE = "kept_trips"
DISTINCT_TABLE = "distinct_trips"

CLEANED_BY_RUN = StructField("cleaned_by_run", IntegerType())

_START, _DUPLICATES = "start", "duplicates"
_RUNS = "cleaned/runs"
_MONTH = SOURCE_MONTH.name


class ReconciliationError(RuntimeError):
    """Raised when a job's output does not reconcile with its input."""


@dataclass(frozen=True)
class CleaningReport:
    """A run's cleaned months, their removal counts per rule, and full-table validation results."""

    months: Mapping[Service, list[date]]
    funnel: DataFrame
    checklist: DataFrame
    passed: bool


def run_clean(
    warehouse: Warehouse,
    period: Period = DEFAULT_PERIOD,
    raw: Mapping[Service, DataFrame] | None = None,
    drop_duplicates: bool = False,
    drop_raw: bool = False,
) -> CleaningReport:
    """Update each service's clean table and validate the written rows against the cleaning rules.

    Only changed months of the warehouse's raw tables are reprocessed. With ``drop_duplicates``,
    any change reprocesses all months, because duplicates can span months. Passing ``raw`` rebuilds
    the whole table from those rows. The stored funnel and checklist always cover all months.

    Validation failures are reported, not raised. The affected months remain pending, and the raw
    tables are retained even if ``drop_raw`` is set.
    """
    run_number = (warehouse.note(_RUNS) or 0) + 1
    services = raw or SERVICES
    cleaners = [
        _Cleaner(warehouse, s, period, drop_duplicates, run_number) for s in services
    ]
    cleaned = run_concurrently(
        warehouse.spark,
        lambda c: c.rebuild(raw[c.service]) if raw else c.catch_up(),
        cleaners,
    )
    warehouse.save_note(_RUNS, run_number)

    def create_funnel_df(steps: list[tuple]) -> DataFrame:
        schema = "taxi_type string, step int, rule string, n_removed bigint, n_remaining bigint"
        return create_small_dataframe(warehouse.spark, steps, schema).coalesce(1)

    steps = [
        step
        for cleaner, months in zip(cleaners, cleaned)
        for step in cleaner.funnel(months)
    ]
    checks = [check for cleaner in cleaners for check in cleaner.checklist()]
    schema = "taxi_type string, rule string, n_violations bigint, status string"
    tables = warehouse.replace_tables(
        {
            FUNNEL_TABLE: create_funnel_df(
                [step for c in cleaners for step in c.funnel(c.months)]
            ),
            CHECKLIST_TABLE: create_small_dataframe(
                warehouse.spark, checks, schema
            ).coalesce(1),
        }
    )

    for step in steps:
        log.info("%s step %d, %s: %d removed, %d remain", *step)
    violations = [(service, rule, n) for service, rule, n, _ in checks if n]
    for violation in violations:
        log.error("%s still breaks %s in %d rows", *violation)
    log.info(FAILED if violations else PASSED)

    if drop_raw:
        drop_raw_tables_if_verified(warehouse, period, drop_duplicates)
    months = {cleaner.service: months for cleaner, months in zip(cleaners, cleaned)}
    return CleaningReport(
        months, create_funnel_df(steps), tables[CHECKLIST_TABLE], not violations
    )


def drop_raw_tables_if_verified(
    warehouse: Warehouse, period: Period = DEFAULT_PERIOD, drop_duplicates: bool = False
) -> bool:
    """Drop the raw tables if all their months were cleaned with these settings and verified."""
    services = [service for service in SERVICES if warehouse.exists(service.raw_table)]
    if any(_Cleaner(warehouse, s, period, drop_duplicates).due() for s in services):
        log.warning(
            "The raw tables stay, because some of their months are not verified as clean"
        )
        return False
    for service in services:
        warehouse.drop(service.raw_table)
    return True


class _Cleaner:
    """Maintains one service's clean table and tracks its per-month state in ``months``."""

    def __init__(
        self,
        warehouse: Warehouse,
        service: Service,
        period: Period,
        drop_duplicates: bool,
        run_number: int | None = None,
    ) -> None:
        self.service = service
        self._warehouse = warehouse
        self._run_number = run_number
        self._rules = build_cleaning_rules(service.pickup, service.dropoff, period)
        self._drop_duplicates = drop_duplicates
        self._settings = [str(period.start), str(period.end), drop_duplicates]
        self._note = f"cleaned/{service.colour}"
        state = (
            warehouse.exists(service.clean_table) and warehouse.note(self._note) or {}
        )
        self.months = {
            date.fromisoformat(month): entry for month, entry in state.items()
        }

    def due(self) -> dict[date, dict]:
        """Return the months that need cleaning, mapped to their current raw source metadata."""
        warehouse = self._warehouse
        table = self.service.raw_table
        month = F.regexp_extract("path", f"{_MONTH}=([-0-9]+)/[^/]*$", 1).cast("date")
        hashes = (
            warehouse.data_files(table)
            .groupBy(month)
            .agg(F.expr("bit_xor(xxhash64(*))"))
        )
        location = warehouse.location(table)
        fingerprints = dict(hashes.collect())
        # A month with no files is empty if it was ever in this table; otherwise it was dropped.
        known = {
            month
            for month, entry in self.months.items()
            if entry["raw"].get("in") == location
        }
        known |= LoadLedger(warehouse, self.service).months_in_table()
        sources = {
            month: {
                "in": location,
                "files": fingerprints.get(month),
                "settings": self._settings,
            }
            for month in sorted(known | fingerprints.keys())
        }
        verified = {
            m: entry["raw"]
            for m, entry in self.months.items()
            if not entry["violations"]
        }
        pending = {
            month: source
            for month, source in sources.items()
            if verified.get(month) != source
        }
        return sources if pending and self._drop_duplicates else pending

    def catch_up(self) -> list[date]:
        raw = self._warehouse.read(self.service.raw_table)
        table = self.service.clean_table
        pending = self.due()
        is_new = not self._warehouse.exists(table)
        if pending or is_new:
            rows = raw.where(in_months(_MONTH, pending))
            self._clean(
                rows, pending, is_whole=is_new, is_by_month=not self._drop_duplicates
            )
        return list(pending)

    def rebuild(self, raw: DataFrame) -> list[date]:
        self.months = {}
        self._clean(raw, {}, is_whole=True, is_by_month=False)
        return sorted(self.months)

    def _clean(
        self,
        raw: DataFrame,
        sources: Mapping[date, dict],
        is_whole: bool,
        is_by_month: bool,
    ) -> None:
        warehouse = self._warehouse
        table = self.service.clean_table
        rows = clean_trips(raw, self._rules)
        if self._drop_duplicates:
            rows = drop_duplicate_trips(rows, self.service.schema().names)
        rows = conform_schema(
            rows.withColumn(CLEANED_BY_RUN.name, F.lit(self._run_number)),
            self.service.schema(CLEANED_BY_RUN, SOURCE_MONTH),
        )
        if not is_by_month:
            rows = rows.hint("rebalance", _MONTH)

        def write_and_validate() -> list:
            if is_whole:
                written = warehouse.replace_table(table, rows, [_MONTH])
            else:
                warehouse.replace_months(table, rows, sources)
                written = warehouse.read(table).where(in_months(_MONTH, sources))
            return count_rule_outcomes(written, self._rules, _MONTH).collect()

        jobs = [
            count_rule_outcomes(raw, self._rules, _MONTH).collect,
            write_and_validate,
        ]
        self._record(sources, *run_concurrently(warehouse.spark, call, jobs))

    def _record(
        self, sources: Mapping[date, dict], raw_counts: list, clean_counts: list
    ) -> None:
        entries = {
            month: {
                "raw": sources.get(month, {}),
                "funnel": Counter(),
                "violations": Counter(),
            }
            for month in {*sources, *(row[_MONTH] for row in raw_counts)}
        }
        for month, failed_rules, n_rows in raw_counts:
            entries[month]["funnel"].update(
                {_START: n_rows, [*failed_rules, _DUPLICATES][0]: n_rows}
            )
        for month, failed_rules, n_rows in clean_counts:
            entries[month]["funnel"][_DUPLICATES] -= n_rows
            entries[month]["violations"].update(dict.fromkeys(failed_rules, n_rows))
        self.months |= entries
        self._warehouse.save_note(
            self._note, {str(m): entry for m, entry in self.months.items()}
        )

    def funnel(self, months: Iterable[date]) -> list[tuple]:
        """Return the initial row count, then the removed and remaining counts for each step."""
        totals = sum(
            (Counter(self.months[month]["funnel"]) for month in months), Counter()
        )
        step_names = [rule.name for rule in self._rules] + [
            _DUPLICATES
        ] * self._drop_duplicates
        removed_counts = [0, *(totals[name] for name in step_names)]
        steps = zip([_START, *step_names], removed_counts, accumulate(removed_counts))
        return [
            (
                self.service.name,
                step_number,
                name,
                n_removed,
                totals[_START] - cumulative_removed,
            )
            for step_number, (name, n_removed, cumulative_removed) in enumerate(steps)
        ]

    def checklist(self) -> list[tuple]:
        totals = sum(
            (Counter(entry["violations"]) for entry in self.months.values()), Counter()
        )
        status = FAILED if totals else PASSED
        return [
            (self.service.name, rule.name, totals[rule.name], status)
            for rule in self._rules
        ]


def quarantine(
    warehouse: Warehouse, rows: DataFrame, rules: Sequence[CleaningRule] = DEFAULT_RULES
) -> DataFrame:
    """Write rejected and valid rows separately, reconcile counts, and return the rejected rows."""
    tables = warehouse.replace_tables(
        {
            QUARANTINE_TABLE: get_rejected_trips(rows, rules),
            KEPT_TABLE: clean_trips(rows, rules),
        }
    )
    n_read = rows.count()
    n_written = sum(table.count() for table in tables.values())
    if n_written != n_read:
        raise ReconciliationError(
            f"Read {n_read} rows, but kept or quarantined {n_written}"
        )
    return tables[QUARANTINE_TABLE]


def deduplicate(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    """Write the deduplicated rows, verify that no duplicates remain, and return the table."""
    deduplicated = warehouse.replace_table(DISTINCT_TABLE, drop_duplicate_trips(rows))
    if n_duplicates := count_duplicates(deduplicated):
        raise ReconciliationError(f"{DISTINCT_TABLE} still holds {n_duplicates} copies")
    return deduplicated
