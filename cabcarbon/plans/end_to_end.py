"""End-to-end pipeline: run the four stages in order, skipping those that are up to date."""

import hashlib
import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from itertools import dropwhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.frames import union_all
from cabcarbon.operators.conform import standardize
from cabcarbon.operators.facts import with_co2
from cabcarbon.period import DEFAULT_PERIOD, Period
from cabcarbon.plans.analyze import LARGEST_TABLE, MONTHLY_TABLE, run_analysis
from cabcarbon.plans.clean import FUNNEL_TABLE, drop_raw_tables_if_verified, run_clean
from cabcarbon.plans.load import (
    LOOKUP_TABLE,
    MANIFEST_TABLE,
    ReloadMode,
    get_source_fingerprints,
    run_load,
)
from cabcarbon.plans.load_ledger import LOADED, LoadLedger
from cabcarbon.plans.models import ENRICHED_FACT, TRIP_FACT
from cabcarbon.plans.reissues import replace_reissued_months
from cabcarbon.plans.transform import run_transform
from cabcarbon.schema import SERVICES, SOURCE_MONTH, YELLOW, Service
from cabcarbon.sources.warehouse import MissingTableError, Warehouse

log = logging.getLogger(__name__)

STAGES = ("load", "clean", "transform", "analyze")

_PROGRESS = "progress"
_FINISHED_RUNS = "finished_runs"
_LAST_CLEANING = "last_cleaning"


@dataclass(frozen=True)
class Settings:
    """Input and processing options for a pipeline run. Only the load stage uses ``source_dir``."""

    source_dir: str | None = None
    period: Period = DEFAULT_PERIOD
    resume_from: Mapping[Service, date] = field(default_factory=dict)
    drop_duplicates: bool = False
    drop_raw: bool = False
    store_fact: bool = False
    fact_name: str = ENRICHED_FACT


def _stage_fingerprint(warehouse: Warehouse, stage: str, settings: Settings) -> str:
    """Hash the settings and files that a stage depends on. If the hash changes, it must rerun."""
    if stage == "load":
        if settings.source_dir is None:
            raise ValueError("The load stage needs a source folder")
        fingerprints = get_source_fingerprints(
            warehouse, settings.source_dir, settings.period
        )
        inputs = (
            settings.source_dir,
            [settings.resume_from.get(s) for s in SERVICES],
            fingerprints,
        )
    else:
        inputs = {
            "clean": settings.drop_duplicates,
            "transform": settings.store_fact,
            "analyze": settings.fact_name,
        }[stage]
    return hashlib.sha256(repr((settings.period, inputs)).encode()).hexdigest()


def run_stage(
    warehouse: Warehouse,
    stage: str,
    settings: Settings,
    reload: ReloadMode = ReloadMode.ALL,
    run_number: int | None = None,
) -> DataFrame:
    """Run one stage on the stored output of upstream stages, and return its report.

    Downstream stages are invalidated as soon as it starts.
    """
    fingerprint = _stage_fingerprint(warehouse, stage, settings)
    completed = _invalidate_stages_from(warehouse, stage)
    log.info("Running the %s stage", stage)
    period, fact = settings.period, settings.fact_name
    if stage == "load":
        source_dir = settings.source_dir
        resume_from = settings.resume_from
        report = run_load(
            warehouse, source_dir, period, resume_from, run_number, reload
        )
    elif stage == "clean":
        report = run_clean(
            warehouse,
            period,
            drop_duplicates=settings.drop_duplicates,
            drop_raw=settings.drop_raw,
        ).checklist
        warehouse.save_note(_LAST_CLEANING, fingerprint)
    elif stage == "transform":
        report = run_transform(warehouse, period, settings.store_fact)
    else:
        in_warehouse = warehouse.exists(fact.lower()) or fact.lower() == ENRICHED_FACT
        report = run_analysis(
            warehouse, period, warehouse.full_name(fact) if in_warehouse else fact
        )
    warehouse.save_note(_PROGRESS, completed | {stage: fingerprint})
    return report


def apply_reissues(warehouse: Warehouse, reissues: DataFrame) -> None:
    """Replace republished months in the yellow raw table and invalidate the clean stage onward."""
    if not warehouse.exists(YELLOW.raw_table):
        raise MissingTableError(
            "Reissues need the raw tables; run the load stage first"
        )
    _invalidate_stages_from(warehouse, "clean")
    for month in replace_reissued_months(warehouse, reissues):
        log.info("Replaced %s with its newest revision", f"{month:%Y-%m}")


def _invalidate_stages_from(warehouse: Warehouse, stage: str) -> dict[str, list]:
    """Invalidate a stage and all downstream stages; return those that remain completed."""
    upstream = STAGES[: STAGES.index(stage)]
    completed = {
        k: v for k, v in (warehouse.note(_PROGRESS) or {}).items() if k in upstream
    }
    warehouse.save_note(_PROGRESS, completed)
    return completed


def refresh(
    warehouse: Warehouse, settings: Settings, from_scratch: bool = False
) -> list[str]:
    """Sync the warehouse with the source files, and return the stages that ran.

    Only new and changed files are loaded and cleaned. After an interruption, the next call resumes
    with the same run number. If nothing has changed, no trips are read or written.
    """
    run_number = (warehouse.note(_FINISHED_RUNS) or 0) + 1
    fingerprints = {
        stage: _stage_fingerprint(warehouse, stage, settings) for stage in STAGES
    }
    completed = {} if from_scratch else warehouse.note(_PROGRESS) or {}
    pending = list(
        dropwhile(lambda stage: completed.get(stage) == fingerprints[stage], STAGES)
    )

    # New cleaning settings and cross-month deduplication also need the raw rows that were dropped.
    needs_all = (
        settings.drop_duplicates
        or warehouse.note(_LAST_CLEANING) != fingerprints["clean"]
    )
    reload = ReloadMode.CHANGED_OR_DROPPED if needs_all else ReloadMode.CHANGED
    if pending[:1] == ["clean"] and any(
        LoadLedger(warehouse, s).has_dropped() for s in SERVICES
    ):
        pending.insert(0, "load")
    for stage in pending:
        run_stage(
            warehouse,
            stage,
            settings,
            ReloadMode.ALL if from_scratch else reload,
            run_number,
        )
    if settings.drop_raw:
        drop_raw_tables_if_verified(
            warehouse, settings.period, settings.drop_duplicates
        )
    warehouse.save_note(_FINISHED_RUNS, run_number)
    return pending


def run_all(
    warehouse: Warehouse, settings: Settings, from_scratch: bool = False
) -> DataFrame:
    """:func:`refresh` the warehouse, then :func:`reconcile` its layers."""
    refresh(warehouse, settings, from_scratch)
    return reconcile(warehouse)


def summarize_files(warehouse: Warehouse) -> DataFrame:
    """Return the load run, raw and clean row counts, and total CO2 for each loaded file."""
    keys = ["taxi_type", SOURCE_MONTH.name]
    clean = union_all(
        standardize(warehouse.read(s.clean_table), s, SOURCE_MONTH) for s in SERVICES
    )
    totals = clean.groupBy(*keys).agg(
        F.expr("count(*) AS n_clean"),
        F.expr(
            "sum(trip_distance) FILTER (WHERE pickup_ts IS NOT NULL) AS trip_distance"
        ),
    )
    co2 = with_co2(totals, warehouse.read(LOOKUP_TABLE)).selectExpr(
        *keys, "trip_co2_kgs AS co2_kg"
    )
    return (
        warehouse.read(MANIFEST_TABLE)
        .where(F.col("status") == LOADED)
        .join(totals, keys, "left")
        .join(co2, keys, "left")
        .selectExpr(*keys, "loaded_by_run", "n_rows AS n_raw", "n_clean", "co2_kg")
        .fillna(0, ["n_clean"])
    )


def reconcile(warehouse: Warehouse) -> DataFrame:
    """Return each service's row count in every layer, total CO2 and maximum trip CO2.

    The raw count comes from the cleaning funnel, as the raw tables may since have been dropped.
    """
    metrics = {
        "n_raw": (warehouse.read(FUNNEL_TABLE).where("step = 0"), "n_remaining"),
        "n_clean": (
            union_all(warehouse.read(service.staging_view) for service in SERVICES),
            "1",
        ),
        "n_fact": (warehouse.read(TRIP_FACT), "1"),
        "n_enriched": (warehouse.read(ENRICHED_FACT), "1"),
        "total_co2_kg": (warehouse.read(MONTHLY_TABLE), "total_co2_kg"),
        "largest_co2_kg": (warehouse.read(LARGEST_TABLE), "trip_co2_kgs"),
    }
    metric_dfs = [
        layer.selectExpr("taxi_type", f"{value_expr} AS {name}")
        for name, (layer, value_expr) in metrics.items()
    ]
    return (
        union_all(metric_dfs, fill_missing=True)
        .groupBy("taxi_type")
        .agg(*(F.sum(name).alias(name) for name in metrics))
        .fillna(0, ["n_clean", "n_fact", "n_enriched"])
    )
