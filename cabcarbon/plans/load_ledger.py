"""Load status of each monthly file, persisted in the warehouse across runs."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from cabcarbon.frames import create_small_dataframe
from cabcarbon.functions.clock import in_months
from cabcarbon.schema import Service
from cabcarbon.sources.monthly_files import MonthFile, SkipReason
from cabcarbon.sources.warehouse import Warehouse

LOADED, PENDING = "loaded", "pending"
MAX_ERROR_LENGTH = 160

_PENDING_ENTRY = {
    "status": PENDING,
    "n_rows": 0,
    "error": "No load has reached this month",
}


class LoadLedger:
    """Tracks the latest load status of each month for one service."""

    def __init__(self, warehouse: Warehouse, service: Service) -> None:
        self._warehouse = warehouse
        self._service = service
        self._note = f"loaded/{service.colour}"
        self._entries: dict[str, dict] = warehouse.note(self._note) or {}
        self._table_folder = warehouse.location(service.raw_table)

    def has_loaded(self, month: date, fingerprint: str | None) -> bool:
        """Return whether the month was last loaded from a file with this fingerprint."""
        return (
            fingerprint is not None
            and self._entries.get(str(month), {}).get("stamp") == fingerprint
        )

    def months_in_table(self) -> set[date]:
        """Return the months loaded since the raw table was last dropped, including empty ones."""
        locations = {
            m: entry["into"] for m, entry in self._entries.items() if "into" in entry
        }
        return {
            date.fromisoformat(m)
            for m, path in locations.items()
            if path == self._table_folder
        }

    def has_dropped(self) -> bool:
        """Return whether the raw table is missing or a loaded month was lost to a table drop."""
        locations = {
            entry["into"] for entry in self._entries.values() if "into" in entry
        }
        return self._table_folder is None or bool(locations - {self._table_folder})

    def record_loaded(self, files: Sequence[MonthFile], run_number: int | None) -> None:
        entry = {"status": LOADED, "run": run_number, "into": self._table_folder}
        self._record({file.month: entry | {"stamp": file.stamp} for file in files})

    def record_skipped(self, skipped: Mapping[date, SkipReason]) -> None:
        self._record(
            {
                month: {
                    "status": status,
                    "n_rows": 0,
                    "error": error[:MAX_ERROR_LENGTH],
                }
                for month, (status, error) in skipped.items()
            }
        )

    def manifest(self, months: Sequence[date]) -> DataFrame:
        """Return one row per month with its status and the number of rows loaded from its file."""
        self._count_new_months()
        entries = {
            month: self._entries.get(str(month), _PENDING_ENTRY) for month in months
        }
        return create_small_dataframe(
            self._warehouse.spark,
            [
                (
                    self._service.name,
                    month,
                    *map(entry.get, ("status", "n_rows", "error", "run")),
                )
                for month, entry in entries.items()
            ],
            "taxi_type string, source_month date, status string, n_rows bigint, error string,"
            " loaded_by_run int",
        )

    def _count_new_months(self) -> None:
        months = [
            m for m in self.months_in_table() if "n_rows" not in self._entries[str(m)]
        ]
        if months:
            raw_df = self._warehouse.read(self._service.raw_table)
            new_df = raw_df.where(in_months("source_month", months))
            counts = dict(new_df.groupBy("source_month").count().collect())
            self._record(
                {
                    m: self._entries[str(m)] | {"n_rows": counts.get(m, 0)}
                    for m in months
                }
            )

    def _record(self, entries: Mapping[date, dict]) -> None:
        self._entries |= {str(month): entry for month, entry in entries.items()}
        self._warehouse.save_note(self._note, self._entries)
