"""Readers for monthly Parquet files that tolerate schema drift and corrupt files."""

import logging
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from posixpath import basename
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabcarbon.frames import union_all
from cabcarbon.operators.conform import conform_schema
from cabcarbon.period import DEFAULT_PERIOD, Period
from cabcarbon.schema import SOURCE_MONTH
from cabcarbon.sources.parquet_layout import (
    Layout,
    read_layout,
    parse_requested_columns,
)
from cabcarbon.sources.storage import Storage

log = logging.getLogger(__name__)

MONTH_PLACEHOLDER = "{month}"
MISSING, UNREADABLE = "missing", "unreadable"

# Spark error conditions caused by an input file rather than by the cluster or the write target.
_FILE_ERROR_PATTERN = re.compile(
    r"\[(FAILED_READ_FILE|CANNOT_READ_FILE_FOOTER|CANNOT_MERGE_|UNABLE_TO_INFER_SCHEMA"
    r"|PARQUET_TYPE_|COLUMN_ALREADY_EXISTS|DATATYPE_MISMATCH|PATH_NOT_FOUND)[\w.]*\].*"
)


class NoReadableMonthError(RuntimeError):
    """Raised when none of the requested months has a readable file."""


@dataclass(frozen=True)
class MonthFile:
    """A monthly source file with a readable Parquet footer."""

    month: date
    path: str
    stamp: str
    layout: Layout

    @property
    def n_bytes(self) -> int:
        return int(self.stamp.partition("@")[0])


class SkipReason(NamedTuple):
    """The status and error message for a skipped month."""

    status: str
    error: str


class MonthlyFiles:
    """Source files matching a path template, where ``{month}`` expands to ``YYYY-MM``.

    For a large month, the path may be a directory of Parquet part files.
    """

    def __init__(self, spark: SparkSession, template: str) -> None:
        if MONTH_PLACEHOLDER not in template:
            raise ValueError(f"The template {template!r} lacks {MONTH_PLACEHOLDER}")
        self._spark = spark
        self._storage = Storage(spark, template)
        self.template = template

    def path(self, month: date) -> str:
        return self.template.replace(MONTH_PLACEHOLDER, f"{month:%Y-%m}")

    def stamp(self, month: date) -> str | None:
        return self._storage.stamp(self.path(month))

    def find(
        self, months: Iterable[date], schema: StructType
    ) -> tuple[list[MonthFile], dict[date, SkipReason]]:
        """Return the readable files and skip reasons for the other months. Reads footers only."""
        files, skipped = [], {}
        for month in months:
            path = self.path(month)
            fingerprint = self.stamp(month)
            if fingerprint is None:
                skipped[month] = SkipReason(
                    MISSING, f"There is no file {basename(path)}"
                )
                continue
            try:
                layout = parse_requested_columns(
                    self._storage.parquet_layout(path), schema
                )
            except OSError as error:
                skipped[month] = _unreadable_skip_reason(str(error))
            else:
                files.append(MonthFile(month, path, fingerprint, layout))
        return files, skipped

    def read(self, files: Sequence[MonthFile], schema: StructType) -> DataFrame:
        """Read files conformed to ``schema`` plus ``source_month``, using one scan per layout."""
        paths_by_layout: dict[Layout, list[str]] = {}
        for file in files:
            paths_by_layout.setdefault(file.layout, []).append(file.path)
        month_col = self._month_in_path()
        target_schema = StructType([*schema, SOURCE_MONTH])
        scans = (read_layout(self._spark, *group) for group in paths_by_layout.items())
        scans_with_month = (
            scan.withColumn(SOURCE_MONTH.name, month_col) for scan in scans
        )
        return union_all(conform_schema(df, target_schema) for df in scans_with_month)

    def _month_in_path(self) -> Column:
        """Extract the month from a fixed offset in the file path, which is cheaper than a regex."""
        marker = "YYYY-MM"
        path_prefix = self.template.partition(MONTH_PLACEHOLDER)[0] + marker
        start = len(self._storage.uri(path_prefix)) - len(marker) + 1
        return F.substring("_metadata.file_path", start, len(marker)).cast("date")


def _unreadable_skip_reason(message: str) -> SkipReason:
    """Build a skip reason, stripping directory URIs so the cause appears early in the message."""
    return SkipReason(UNREADABLE, re.sub(r"\b\w+:/\S*/", "", message))


def isolate_corrupt_files(
    files: Sequence[MonthFile], action: Callable[[Sequence[MonthFile]], None]
) -> dict[date, SkipReason]:
    """Run ``action`` on the files as a batch, skipping corrupt ones, and return the skip reasons.

    A file with a valid footer can still have corrupt pages or an incompatible column type. If the
    error names a file, retry without it; otherwise bisect the batch and retry each half. Errors
    not caused by an input file are re-raised.
    """
    if not files:
        return {}
    try:
        action(files)
        return {}
    except (Py4JJavaError, PySparkException) as error:
        match = _FILE_ERROR_PATTERN.search(str(error))
        if not match:
            raise
    corrupt = [
        file
        for file in files
        if len(files) == 1 or basename(file.path) in match.group()
    ]
    if corrupt:
        remaining = [file for file in files if file != corrupt[0]]
        return {
            corrupt[0].month: _unreadable_skip_reason(match.group())
        } | isolate_corrupt_files(remaining, action)
    middle = len(files) // 2
    return isolate_corrupt_files(files[:middle], action) | isolate_corrupt_files(
        files[middle:], action
    )


def scan_monthly_parquet(
    spark: SparkSession,
    template: str,
    schema: StructType,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Scan every readable month in ``period`` without persisting the result."""
    source = MonthlyFiles(spark, template)
    files, skipped = source.find(period.months(), schema)
    for month, reason in skipped.items():
        log.warning("Skipped %s: %s", source.path(month), reason.error)
    if not files:
        raise NoReadableMonthError(f"No readable file matches {template}")
    return source.read(files, schema)
