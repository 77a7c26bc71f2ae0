"""Parquet tables and views stored under one root directory and registered in the Spark catalog."""

import hashlib
import json
import logging
import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from typing import Any, Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from cabcarbon.frames import collect_distinct_months, union_with_labels
from cabcarbon.operators.conform import conform_schema
from cabcarbon.session import make_temp_path, run_concurrently
from cabcarbon.sources.storage import Storage, ChecksumMismatchError
from cabcarbon.sql_text import identifier, string

log = logging.getLogger(__name__)

_PROGRESS_KEYS = ("batches", "staged")


class MissingTableError(LookupError):
    """Raised when a required warehouse, table or view does not exist."""


def _format_column_ddl(fields: Iterable[StructField]) -> str:
    return ", ".join(
        f"{identifier(f.name)} {f.dataType.simpleString()}" for f in fields
    )


def _parse_partition_values(path: str) -> dict[str, str]:
    return dict(unquote(segment).split("=", 1) for segment in path.split("/"))


def _partition_clause(partition: Mapping[str, object]) -> str:
    values = ", ".join(
        f"{identifier(key)} = {string(value)}" for key, value in partition.items()
    )
    return f"PARTITION ({values})"


class Warehouse:
    """A catalog database whose tables are stored in subdirectories of ``root``.

    Each table version has its own directory. A metadata file under ``root`` records the current
    version or the view definition, so later sessions can find it without a persistent metastore.
    Replaced or dropped versions are never read again. Their directories are deleted only if this
    process created them; :meth:`leftovers` lists the rest for manual cleanup.
    """

    def __init__(
        self, spark: SparkSession, root: str, database: str | None = None
    ) -> None:
        self.spark = spark
        self._storage = Storage(spark, root)
        self.root = self._storage.absolute(root)
        self.database = (
            database or f"trips_{hashlib.sha256(self.root.encode()).hexdigest()[:16]}"
        )
        self._registered: dict[str, dict] = {}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {identifier(self.database)}"
            f" LOCATION {string(self.root)}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the session's shared directory."""
        return cls(spark, make_temp_path(spark, "warehouse"))

    @classmethod
    def open(cls, spark: SparkSession, root: str, database: str | None = None) -> Self:
        """Open an existing warehouse and register all its tables and views in the catalog."""
        if not Storage(spark, root).exists(f"{root}/_notes/tables"):
            raise MissingTableError(f"There is no warehouse in {root}")
        warehouse = cls(spark, root, database)
        for table in warehouse._names():
            warehouse.exists(table)
        return warehouse

    def full_name(self, table: str) -> str:
        """Return the quoted, database-qualified table name for use in Spark SQL."""
        return f"{identifier(self.database)}.{identifier(table)}"

    def exists(self, table: str) -> bool:
        """Return whether the table or view exists, syncing its catalog entry as a side effect."""
        definition = self._definition(table)
        if "displaces" in definition:
            self._move_staged_files_in(table)
        elif definition:
            for dependency in definition.get("reads", ()):
                self._require(dependency)
            self._register(table, definition)
        return bool(definition)

    def is_view(self, table: str) -> bool:
        return "select" in self._definition(table)

    def read(self, table: str) -> DataFrame:
        self._require(table)
        return self.spark.table(self.full_name(table))

    def location(self, table: str) -> str | None:
        """Return the directory of the table's current version."""
        version = self._definition(table).get("version")
        return version and f"{self._home(table)}/{version}"

    def row_counts(self, tables: Iterable[str]) -> DataFrame:
        """Return ``table_name`` and ``n_rows`` for each table. Missing tables report 0 rows."""
        table_dfs = {
            t: self.read(t) if self.exists(t) else self.spark.range(0) for t in tables
        }
        counts = {
            name: df.selectExpr("count(*) AS n_rows") for name, df in table_dfs.items()
        }
        return union_with_labels("table_name", counts)

    def data_files(self, table: str, all_versions: bool = False) -> DataFrame:
        """Return the ``path`` and ``length`` of a table's data files without opening them."""
        directory = self._home(table) if all_versions else self.location(table)
        paths = [directory] if directory and self._storage.exists(directory) else []
        options = {"recursiveFileLookup": True, "pathGlobFilter": "*.parquet"}
        return self.spark.read.load(paths, "binaryFile", **options).select(
            "path", "length"
        )

    def leftovers(self) -> list[str]:
        """List orphaned directories that no table references and that can be deleted manually."""
        return [
            f"{self._home(table)}/{name}"
            for table in self._names()
            for name in self._storage.names_in(self._home(table))
            if name not in map(self._definition(table).get, ("version", "staged"))
        ]

    def partitions(self, table: str) -> list[dict[str, str]]:
        """Return the partition spec, with string values, of each partition in the catalog."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.full_name(table)}").collect()
        return [_parse_partition_values(row.partition) for row in rows]

    def partition_columns(self, table: str) -> list[str]:
        return self._definition(table).get("partition_by", [])

    def ensure_table(
        self, table: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> list[str]:
        """Create the table or add any missing columns, and return the new column names.

        Schema evolution is additive: no data is rewritten and new columns are null in old rows.
        """
        if not self.exists(table) or self.is_view(table):
            self._switch_to(table, self._new_folder(table), schema, partition_by)
            return schema.names
        current_schema = self.read(table).schema
        existing_names = {name.lower() for name in current_schema.names}
        new_fields = [
            field for field in schema if field.name.lower() not in existing_names
        ]
        if new_fields:
            column_ddl = _format_column_ddl([*current_schema, *new_fields])
            self._define(table, self._definition(table) | {"columns": column_ddl})
        return [field.name for field in new_fields]

    def replace_table(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the resulting table.

        The data is written as a new version. Readers see the old one until the write completes.
        """
        version = self._write_aside(table, df, partition_by)
        self._switch_to(table, version, df.schema, partition_by)
        return self.spark.table(self.full_name(table))

    def replace_tables(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite independent tables concurrently and return the resulting tables by name."""
        results = run_concurrently(
            self.spark, lambda t: self.replace_table(t, tables[t]), list(tables)
        )
        return dict(zip(tables, results))

    def replace_view(self, view: str, query: str) -> DataFrame:
        """Create or replace a persistent view. ``query`` refers to tables/views as ``{name}``."""
        self._claim(view)
        dependencies = re.findall(r"\{(\w+)\}", query)
        for dependency in dependencies:
            self._require(dependency)
        self._define(view, {"select": query, "reads": dependencies})
        self._remove_unused(view)
        return self.spark.table(self.full_name(view))

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df``, matching columns by name and filling missing columns with null."""
        self._insert(table, df, overwrite=False)

    def append_once(
        self, table: str, df: DataFrame, writer: str, batch_id: int
    ) -> None:
        """Append idempotently: skip the batch if ``writer`` already committed it or a later one."""
        conformed_df = conform_schema(df, self.read(table).schema)
        if "staged" in self._definition(table):
            self._move_staged_files_in(table)
        last_batch_ids = self._definition(table).get("batches", {})
        if batch_id > last_batch_ids.get(writer, -1):
            staged = self._write_aside(
                table, conformed_df, self.partition_columns(table)
            )
            self._commit_staged(
                table, staged=staged, batches=last_batch_ids | {writer: batch_id}
            )

    def swap_partitions(
        self,
        table: str,
        df: DataFrame,
        validate: Callable[[DataFrame], None],
        max_rows_per_file: int,
    ) -> None:
        """Stage ``df`` and swap in its partitions if the staged data passes ``validate``."""
        conformed_df = conform_schema(df, self.read(table).schema)
        keys = self.partition_columns(table)
        if "staged" in self._definition(table):
            raise RuntimeError(
                f"A batch is only partly in {table}; let its stream finish it first"
            )
        staged = self._write_aside(
            table, conformed_df, keys, validate, maxRecordsPerFile=max_rows_per_file
        )
        self._commit_staged(table, staged=staged, displaces=True)

    def replace_partitions(self, table: str, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``. Nothing changes unless all are written."""
        self._insert(table, df, overwrite=True)

    def replace_months(
        self,
        table: str,
        df: DataFrame,
        months: Iterable[date],
        column: str = "source_month",
    ) -> None:
        """Overwrite the given months with ``df``, clearing any month that has no rows in ``df``."""
        existing_months = {partition[column] for partition in self.partitions(table)}
        months_to_clear = {month for month in months if str(month) in existing_months}
        if months_to_clear:
            months_to_clear.difference_update(collect_distinct_months(df, column))
        self.replace_partitions(table, df)
        for month in months_to_clear:
            self.clear_partition(table, {column: month})

    def clear_partition(self, table: str, partition: Mapping[str, object]) -> None:
        """Truncate and drop a single partition, given its full partition spec."""
        name = self.full_name(table)
        clause = _partition_clause(partition)
        nulls = ", ".join(
            "NULL" for column in self.read(table).columns if column not in partition
        )
        self.spark.sql(f"INSERT OVERWRITE {name} {clause} SELECT {nulls} WHERE false")
        self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {clause}")

    def drop(self, table: str) -> None:
        """Drop a table or view if it exists. A table recreated with the same name starts empty."""
        if not self._definition(table):
            return
        self._save_definition(table, {})
        self._unregister(table)
        self._remove_unused(table)
        if self._storage.names_in(self._home(table)):
            log.warning(
                "Earlier runs left files in %s that are now unused", self._home(table)
            )

    def note(self, name: str) -> Any:
        """Return metadata saved by :meth:`save_note`, or ``None`` if missing or incomplete."""
        path = self._note_path(name)
        try:
            return (
                json.loads(self._storage.read_text(path))
                if self._storage.exists(path)
                else None
            )
        except (json.JSONDecodeError, ChecksumMismatchError):
            return None

    def save_note(self, name: str, value: Any) -> None:
        """Save a small JSON metadata value, such as job progress, alongside the tables."""
        self._storage.write_text(self._note_path(name), json.dumps(value))

    def _note_path(self, name: str) -> str:
        return f"{self.root}/_notes/{name}.json"

    def _names(self) -> list[str]:
        filenames = self._storage.names_in(f"{self.root}/_notes/tables")
        return [name.removesuffix(".json") for name in filenames]

    def _definition(self, table: str) -> dict:
        definition = self.note(f"tables/{table}")
        return self.note(f"spare/{table}") or {} if definition is None else definition

    def _save_definition(self, table: str, definition: dict) -> None:
        """Save a definition, with a backup to read if the rewrite is in progress or interrupted."""
        if self._definition(table):
            self.save_note(f"spare/{table}", definition)
        self.save_note(f"tables/{table}", definition)

    def _require(self, table: str) -> None:
        if not self.exists(table):
            raise MissingTableError(f"There is no table or view {table} in {self.root}")

    def _home(self, table: str) -> str:
        if not re.fullmatch(r"[a-z][a-z0-9_]*", table):
            raise ValueError(
                f"Table names use lower-case letters, digits and _, got {table!r}"
            )
        return f"{self.root}/{table}"

    def _claim(self, table: str) -> None:
        """Reserve a name, raising if it conflicts with an unmanaged directory or catalog entry."""
        table_dir = self._home(table)
        name = self.full_name(table)
        if not self._storage.exists(self._note_path(f"tables/{table}")):
            if self._storage.exists(table_dir) or self.spark.catalog.tableExists(name):
                raise FileExistsError(
                    f"{table_dir} or {name} exists but was not made by this warehouse"
                )
            self.save_note(f"tables/{table}", {})

    def _new_folder(self, table: str) -> str:
        self._claim(table)
        version = f"v{uuid.uuid4().hex[:16]}"
        self._storage.make_own_folder(f"{self._home(table)}/{version}")
        return version

    def _write_aside(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str],
        validate: Callable[[DataFrame], None] | None = None,
        **options: object,
    ) -> str:
        """Write ``df`` to a new staging directory, invisible to readers, and return its name."""
        version = self._new_folder(table)
        path = f"{self._home(table)}/{version}"
        try:
            df.write.mode("append").options(**options).partitionBy(
                *partition_by
            ).parquet(path)
            if validate:
                validate(self.spark.read.schema(df.schema).parquet(path))
        except Exception:
            self._storage.remove_if_own(path)
            raise
        return version

    def _switch_to(
        self, table: str, version: str, schema: StructType, partition_by: Sequence[str]
    ) -> None:
        """Make ``version`` current, retaining the previous version for in-flight queries."""
        previous_version = self._definition(table).get("version")
        layout = {
            "columns": _format_column_ddl(schema),
            "partition_by": list(partition_by),
        }
        self._define(table, layout | {"version": version})
        if previous_version:
            self._remove_unused(table, version, previous_version)

    def _remove_unused(self, table: str, *retained_versions: str) -> None:
        for name in set(self._storage.names_in(self._home(table))).difference(
            retained_versions
        ):
            self._storage.remove_if_own(f"{self._home(table)}/{name}")

    def _commit_staged(self, table: str, **updates: object) -> None:
        """Record the pending commit, then move the staged files into the table.

        An interrupted commit is completed by the next append or, for a swap, the next read.
        """
        self._save_definition(table, self._definition(table) | updates)
        self._move_staged_files_in(table)

    def _move_staged_files_in(self, table: str) -> None:
        definition = self._definition(table)
        storage = self._storage
        live_dir = self.location(table)
        staging_dir = f"{self._home(table)}/{definition.pop('staged')}"
        overwrite = definition.pop("displaces", False)
        backup_dir = f"{staging_dir}-displaced"
        if overwrite and storage.is_own(live_dir) and not storage.exists(backup_dir):
            storage.make_own_folder(backup_dir)
        partitions = storage.folders_below(staging_dir, len(definition["partition_by"]))
        for part in partitions:
            skip_backup = not overwrite or storage.exists(f"{backup_dir}/old/{part}")
            if not skip_backup:
                storage.make_folder(f"{live_dir}/{part}")
                storage.move(f"{live_dir}/{part}", f"{backup_dir}/old/{part}")
            for name in storage.names_in(f"{staging_dir}/{part}"):
                storage.move(
                    f"{staging_dir}/{part}/{name}", f"{live_dir}/{part}/{name}"
                )
        self._register(table, definition)
        if clauses := [
            _partition_clause(_parse_partition_values(part))
            for part in partitions
            if part
        ]:
            partition_sql = " ".join(clauses)
            self.spark.sql(
                f"ALTER TABLE {self.full_name(table)} ADD IF NOT EXISTS {partition_sql}"
            )
        self.spark.catalog.refreshTable(self.full_name(table))
        self._save_definition(table, definition)
        storage.remove_if_own(staging_dir)
        storage.remove_if_own(backup_dir)

    def _define(self, table: str, definition: dict) -> None:
        self._register(table, definition)
        self._save_definition(table, definition)

    def _register(self, table: str, definition: dict) -> None:
        """Sync the catalog with a definition, in place where possible to avoid downtime."""
        desired = {
            key: value for key, value in definition.items() if key not in _PROGRESS_KEYS
        }
        current = self._registered.get(table, {})
        name = self.full_name(table)
        if desired == current:
            return
        if "select" in desired:
            if "select" not in current:
                self._unregister(table)
            query = desired["select"].format_map(
                {t: self.full_name(t) for t in desired["reads"]}
            )
            self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
        else:
            location = string(f"{self._home(table)}/{desired['version']}")
            keys = ", ".join(map(identifier, desired["partition_by"]))
            if not keys and current | {"version": desired["version"]} == desired:
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
            else:
                self._unregister(table)
                self.spark.sql(
                    f"CREATE TABLE {name} ({desired['columns']}) USING parquet"
                    " OPTIONS (partitionOverwriteMode 'dynamic')"
                    f" {keys and f'PARTITIONED BY ({keys})'} LOCATION {location}"
                )
                if keys:
                    self.spark.catalog.recoverPartitions(name)
        self._registered[table] = desired

    def _unregister(self, table: str) -> None:
        name = self.full_name(table)
        catalog = self.spark.catalog
        self._registered.pop(table, None)
        if catalog.tableExists(name):
            kind = {"VIEW": "VIEW", "EXTERNAL": "TABLE"}.get(
                catalog.getTable(name).tableType
            )
            if not kind:
                raise FileExistsError(
                    f"{name} exists but was not made by this warehouse"
                )
            self.spark.sql(f"DROP {kind} {name}")

    def _insert(self, table: str, df: DataFrame, overwrite: bool) -> None:
        name = self.full_name(table)
        conform_schema(df, self.read(table).schema).write.insertInto(name, overwrite)
        # Streaming micro-batches write from a cloned session, leaving this session's cache stale.
        self.spark.catalog.refreshTable(name)
