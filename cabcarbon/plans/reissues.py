"""Apply republished monthly files to an existing raw table.

Each job is a single write that overwrites only the affected partitions, and Spark commits them only
after all are written. A failed job therefore leaves the existing rows unchanged.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.frames import collect_distinct_months
from cabcarbon.functions.clock import in_months
from cabcarbon.operators.conform import conform_schema
from cabcarbon.operators.revisions import (
    FIRST_REVISION,
    with_initial_revision,
    matches_revisions,
    get_latest_revisions,
    get_pending_revisions,
)
from cabcarbon.schema import REVISION, SOURCE_MONTH, YELLOW, Service
from cabcarbon.sources.warehouse import Warehouse


def _conform_to_revision_schema(df: DataFrame, service: Service) -> DataFrame:
    return conform_schema(df, service.schema(SOURCE_MONTH, REVISION))


def store_first_delivery(
    warehouse: Warehouse, df: DataFrame, service: Service = YELLOW
) -> None:
    """Write the initial load of the raw table, with every row at revision 0."""
    conformed_df = _conform_to_revision_schema(with_initial_revision(df), service).hint(
        "rebalance", SOURCE_MONTH.name
    )
    warehouse.replace_table(service.raw_table, conformed_df, [SOURCE_MONTH.name])


def read_raw_with_revisions(
    warehouse: Warehouse, service: Service = YELLOW
) -> DataFrame:
    """Read the raw table with ``source_month`` and ``revision``, which defaults to 0 if missing."""
    raw_df = _conform_to_revision_schema(warehouse.read(service.raw_table), service)
    return raw_df.fillna(FIRST_REVISION, [REVISION.name])


def _prepare_table_for_reissues(warehouse: Warehouse, service: Service) -> DataFrame:
    schema = service.schema(SOURCE_MONTH, REVISION)
    warehouse.ensure_table(service.raw_table, schema, [SOURCE_MONTH.name])
    return read_raw_with_revisions(warehouse, service)


def replace_reissued_months(
    warehouse: Warehouse, reissues_df: DataFrame, service: Service = YELLOW
) -> list[date]:
    """Overwrite each reissued month with its latest revision and return the replaced months."""
    pending_revisions = get_pending_revisions(
        _prepare_table_for_reissues(warehouse, service), reissues_df
    )
    if pending_revisions:
        latest_df = reissues_df.where(matches_revisions(pending_revisions)).hint(
            "rebalance", SOURCE_MONTH.name
        )
        warehouse.replace_partitions(service.raw_table, latest_df)
    return sorted(pending_revisions)


def reload_by_pickup_month(
    warehouse: Warehouse, reissues_df: DataFrame, service: Service = YELLOW
) -> None:
    """Apply files as a delete-and-insert on pickup month, ordered by month and revision.

    Each file deletes all existing rows picked up in its month, then inserts its own rows. A row is
    retained if and only if no later file covers its pickup month, so one write applies the whole
    sequence. Rows dated outside their file's month can be lost or duplicated this way, which
    :func:`replace_reissued_months` avoids.
    """
    latest_revisions = get_latest_revisions(reissues_df)
    if not latest_revisions:
        return
    pickup_month = f"trunc({service.pickup}, 'month')"
    in_reloaded_month = F.coalesce(
        in_months(pickup_month, latest_revisions), F.lit(False)
    )
    inserted_after_last_delete = F.expr(f"{pickup_month} < source_month") | (
        F.expr(f"{pickup_month} = source_month") & matches_revisions(latest_revisions)
    )
    existing_df = _prepare_table_for_reissues(warehouse, service)
    affected_months = {
        *latest_revisions,
        *collect_distinct_months(existing_df.where(in_reloaded_month), "source_month"),
    }
    merged_df = existing_df.where(
        in_months("source_month", affected_months) & ~in_reloaded_month
    ).unionByName(
        _conform_to_revision_schema(reissues_df, service).where(
            ~in_reloaded_month | inserted_after_last_delete
        )
    )
    warehouse.replace_months(
        service.raw_table,
        merged_df.hint("rebalance", SOURCE_MONTH.name),
        affected_months,
    )
