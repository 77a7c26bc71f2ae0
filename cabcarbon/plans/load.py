"""Load stage: ingest monthly trip files into raw tables and the vehicle CSV into a lookup table.

Raw tables are partitioned by the month in the file name, not by pickup month. Reloading a month
therefore overwrites exactly that file's rows, regardless of pickup time, and needs no shuffle.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from datetime import date
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField

from cabcarbon.frames import union_all, union_with_labels
from cabcarbon.operators.factors import emission_factors
from cabcarbon.period import DEFAULT_PERIOD, Period
from cabcarbon.plans.load_ledger import LoadLedger
from cabcarbon.schema import SERVICES, SOURCE_MONTH, Service
from cabcarbon.session import run_concurrently
from cabcarbon.sources.csv_files import read_vehicles
from cabcarbon.sources.monthly_files import (
    MonthFile,
    MonthlyFiles,
    NoReadableMonthError,
    isolate_corrupt_files,
)
from cabcarbon.sources.storage import Storage
from cabcarbon.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LOOKUP_TABLE = "vehicle_emissions"
MANIFEST_TABLE = "load_manifest"
VEHICLES_FILE = "vehicle_emissions.csv"

# Commit a batch once it reaches this size, so an interruption loses at most this plus one month.
COMMIT_BYTES = 64 << 30

_RUN = StructField("loaded_by_run", IntegerType())


class ReloadMode(Enum):
    """Controls which previously loaded files are reloaded."""

    ALL = "all of them"
    CHANGED = "those whose size or time has changed"
    CHANGED_OR_DROPPED = "those too whose rows were dropped with a raw table"


def load_service(
    warehouse: Warehouse,
    service: Service,
    source_dir: str,
    period: Period = DEFAULT_PERIOD,
    resume_from: date | None = None,
    run_number: int | None = None,
    reload_mode: ReloadMode = ReloadMode.ALL,
    commit_bytes: int = COMMIT_BYTES,
) -> DataFrame:
    """Load one service's files into its raw table and return a manifest, one row per month.

    Months before ``resume_from`` are neither read nor rewritten. A missing or unreadable file is
    skipped, leaving its existing partition unchanged. If ``run_number`` is given, it is written
    to the ``loaded_by_run`` column.

    Raises:
        NoReadableMonthError: months were requested but none could be loaded.
    """
    table = service.raw_table
    lineage_fields = [] if run_number is None else [_RUN]
    warehouse.ensure_table(
        table, service.schema(*lineage_fields, SOURCE_MONTH), [SOURCE_MONTH.name]
    )

    source = MonthlyFiles(warehouse.spark, f"{source_dir}/{service.file_template}")
    ledger = LoadLedger(warehouse, service)
    first_month = (resume_from or period.start).replace(day=1)
    expected = [month for month in period.months() if month >= first_month]
    to_load = [
        month
        for month in expected
        if reload_mode is ReloadMode.ALL
        or not ledger.has_loaded(month, source.stamp(month))
        or (
            reload_mode is ReloadMode.CHANGED_OR_DROPPED
            and month not in ledger.months_in_table()
        )
    ]
    source_files, skipped = source.find(to_load, service.schema())

    def write_batch(files: Sequence[MonthFile]) -> None:
        df = source.read(files, service.schema()).withColumn(
            _RUN.name, F.lit(run_number)
        )
        warehouse.replace_months(table, df, [file.month for file in files])
        ledger.record_loaded(files, run_number)

    try:
        for batch in _split_commit_batches(source_files, commit_bytes):
            skipped |= isolate_corrupt_files(batch, write_batch)
    finally:
        ledger.record_skipped(skipped)

    for month, (status, error) in sorted(skipped.items()):
        log.warning(
            "%s: skipped %s month %s: %s", table, status, f"{month:%Y-%m}", error
        )
    if expected and len(skipped) == len(expected):
        raise NoReadableMonthError(f"No readable file matches {source.template}")
    log.info(
        "%s: loaded %d of %d months", table, len(to_load) - len(skipped), len(expected)
    )
    return ledger.manifest(expected).drop(_RUN.name)


def _split_commit_batches(
    files: Sequence[MonthFile], commit_bytes: int
) -> Iterator[list[MonthFile]]:
    """Yield consecutive files in exponentially growing batches, starting with a single file.

    No later batch has more files than were committed before it, so an interruption preserves at
    least half of the work, while ten years of small files still take only eight commits.
    """
    batch, n_bytes = [], 0
    for position, file in enumerate(files, start=1):
        batch.append(file)
        n_bytes += file.n_bytes
        if (
            2 * len(batch) >= position
            or n_bytes >= commit_bytes
            or position == len(files)
        ):
            yield batch
            batch, n_bytes = [], 0


def load_trips(
    warehouse: Warehouse,
    source_dir: str,
    period: Period = DEFAULT_PERIOD,
    resume_from: Mapping[Service, date] | None = None,
    run_number: int | None = None,
    reload_mode: ReloadMode = ReloadMode.ALL,
    need_both: bool = True,
) -> DataFrame:
    """Load both services concurrently and return a combined manifest.

    A service with a resume month loads all files from that month on, ignoring ``reload_mode``.

    Raises:
        NoReadableMonthError: a service has no readable files. If ``need_both`` is false,
            the error is only logged, provided the other service loaded.
    """

    def try_load_service(service: Service) -> DataFrame | None:
        resume_month = (resume_from or {}).get(service)
        mode = ReloadMode.ALL if resume_month else reload_mode
        try:
            return load_service(
                warehouse, service, source_dir, period, resume_month, run_number, mode
            )
        except NoReadableMonthError as error:
            if need_both:
                raise
            log.error("%s", error)
            return None

    manifests = [
        m
        for m in run_concurrently(warehouse.spark, try_load_service, SERVICES)
        if m is not None
    ]
    if not manifests:
        raise NoReadableMonthError(f"{source_dir} holds no readable trip file")
    return union_all(manifests)


def get_source_fingerprints(
    warehouse: Warehouse, source_dir: str, period: Period
) -> list[str | None]:
    """Return the size and modification time of each expected source file, without opening it."""
    names = [
        s.file_template.format(month=f"{m:%Y-%m}")
        for s in SERVICES
        for m in period.months()
    ]
    storage = Storage(warehouse.spark, source_dir)
    return [storage.stamp(f"{source_dir}/{name}") for name in (VEHICLES_FILE, *names)]


def stored_months(warehouse: Warehouse) -> DataFrame:
    """Return the row count of each raw table partition and the run that wrote it.

    The raw tables must have been loaded with a run number.
    """
    stats_by_service = {
        service.name: warehouse.read(service.raw_table)
        .groupBy("source_month")
        .agg(F.count("*").alias("n_rows"), F.max(_RUN.name).alias(_RUN.name))
        for service in SERVICES
    }
    return union_with_labels("taxi_type", stats_by_service)


def load_lookup(warehouse: Warehouse, csv_path: str) -> DataFrame:
    """Overwrite the emission factor lookup from the vehicle CSV and return the stored table."""
    vehicles_df = read_vehicles(warehouse.spark, csv_path)
    return warehouse.replace_table(LOOKUP_TABLE, emission_factors(vehicles_df))


def run_load(
    warehouse: Warehouse,
    source_dir: str,
    period: Period = DEFAULT_PERIOD,
    resume_from: Mapping[Service, date] | None = None,
    run_number: int | None = None,
    reload_mode: ReloadMode = ReloadMode.ALL,
) -> DataFrame:
    """Run the load stage and return the row count of each loaded table.

    The manifest is written even if the load fails. It covers every month of the period for both
    services, with the latest status from this or an earlier run.
    """
    try:
        load_lookup(warehouse, f"{source_dir}/{VEHICLES_FILE}")
        load_trips(
            warehouse,
            source_dir,
            period,
            resume_from,
            run_number,
            reload_mode,
            need_both=False,
        )
    finally:
        manifests = [
            LoadLedger(warehouse, s).manifest(period.months()) for s in SERVICES
        ]
        warehouse.replace_table(MANIFEST_TABLE, union_all(manifests).coalesce(1))
    return warehouse.row_counts(
        [*(service.raw_table for service in SERVICES), LOOKUP_TABLE]
    )
