"""Python data source implementing the ``warc`` format for ``spark.read`` and ``DataFrame.write``.

Paths are opened with PyArrow, so they may be local or on HDFS, S3, GCS or Azure. Read options:

``headers``
    Comma-separated extra header fields to expose as columns. ``X-Page-Id`` becomes ``x_page_id``.
``payloads``
    ``false`` omits the ``http_headers`` and ``payload`` columns and skips reading content blocks.
``partition_bytes``
    Maximum total file size per input partition. A larger file gets its own partition.
``pushdown``
    ``true`` pushes down filters on header columns, skipping the blocks of non-matching records.
    Spark 4.1 leaks one query's pushed filters into later queries on the same DataFrame,
    so enable this through :func:`cabcarbon.llm.web_archive.read_warc`, which prevents that.
"""

import io
import operator
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from posixpath import abspath, relpath

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as api
from pyspark.sql.types import StructType

from cabcarbon.llm.warc_records import RecordReader, encode_record

HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
}
_BLOCK_COLUMNS = ("http_headers", "payload")
_COLUMN_TYPES = {"content_length": "long"} | dict.fromkeys(_BLOCK_COLUMNS, "binary")
_ARROW_TYPES = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
_BATCH_BYTES = 4 << 20
_HIDDEN_PATH_PATTERN = re.compile("(^|/)[_.]")

_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
    api.In: lambda value, values: value in values
    or (None if None in values else False),
}


class WarcDataSource(api.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        names = [
            *self._header_columns(),
            *_BLOCK_COLUMNS * self._is_on("payloads", True),
        ]
        return ", ".join(
            f"`{name}` {_COLUMN_TYPES.get(name, 'string')}" for name in names
        )

    def reader(self, schema: StructType) -> "WarcReader":
        partition_bytes = int(self.options.get("partition_bytes", 16 << 20))
        reader_cls = (
            FilteringWarcReader if self._is_on("pushdown", False) else WarcReader
        )
        return reader_cls(
            self.options["path"], schema.names, self._header_columns(), partition_bytes
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("An archive is only ever added to; use the mode 'append'")
        return WarcWriter(
            self.options["path"], int(self.options.get("file_bytes", 256 << 20))
        )

    def _is_on(self, option: str, default: bool) -> bool:
        return str(self.options.get(option, default)).lower() == "true"

    def _header_columns(self) -> dict[str, str]:
        extra_fields = self.options.get("headers", "").replace(",", " ").split()
        return HEADER_COLUMNS | {
            field.lower().replace("-", "_"): field for field in extra_fields
        }


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), abspath(path.removeprefix("file:"))
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _evaluate_filter(condition: api.Filter, row: dict) -> bool | None:
    """Evaluate a filter with SQL three-valued logic, returning ``None`` for unknown."""
    if isinstance(condition, api.Not):
        return {True: False, False: True, None: None}[
            _evaluate_filter(condition.child, row)
        ]
    value = row[condition.attribute[0]]
    if isinstance(condition, api.IsNull | api.IsNotNull):
        return (value is None) == isinstance(condition, api.IsNull)
    if isinstance(condition, api.EqualNullSafe):
        return value == condition.value
    return (
        None if value is None else _COMPARISONS[type(condition)](value, condition.value)
    )


class WarcReader(api.DataSourceReader):
    def __init__(
        self,
        path: str,
        columns: list[str],
        fields: dict[str, str],
        partition_bytes: int,
    ) -> None:
        self._path = path
        self._columns = columns
        self._partition_bytes = partition_bytes
        self._fields = {column: field.lower() for column, field in fields.items()}
        self._filters: list[api.Filter] = []

    def partitions(self) -> list[api.InputPartition]:
        """Bin-pack files into partitions, largest first, skipping names with a _ or . prefix."""
        filesystem, root = _resolve_filesystem(self._path)
        file_infos = [filesystem.get_file_info(root)]
        if not file_infos[0].is_file:
            file_infos = [
                info
                for info in filesystem.get_file_info(
                    fs.FileSelector(root, recursive=True)
                )
                if info.is_file
                and not _HIDDEN_PATH_PATTERN.search(relpath(info.path, root))
            ]
        file_groups, n_bytes = [[]], 0
        for info in sorted(file_infos, key=lambda info: (-info.size, info.path)):
            if file_groups[-1] and n_bytes + info.size > self._partition_bytes:
                file_groups.append([])
                n_bytes = 0
            file_groups[-1].append(info.path)
            n_bytes += info.size
        return [api.InputPartition(paths) for paths in file_groups]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {c: _ARROW_TYPES[_COLUMN_TYPES.get(c, "string")] for c in self._columns}
        )
        rows, n_bytes = [], 0
        for row in chain.from_iterable(map(self._rows_of, partition.value)):
            rows.append(row)
            n_bytes += row["content_length"] + 1024
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, n_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _rows_of(self, path: str) -> Iterator[dict]:
        needs_block = any(column in self._columns for column in _BLOCK_COLUMNS)
        with io.BufferedReader(
            _resolve_filesystem(self._path)[0].open_input_file(path), 1 << 18
        ) as file:
            records = RecordReader(file)
            for headers in records:
                row = {
                    column: headers.get(field) for column, field in self._fields.items()
                }
                row["content_length"] = int(row["content_length"])
                if all(_evaluate_filter(condition, row) for condition in self._filters):
                    if needs_block:
                        row |= _split_block(
                            records.read_block(), row["content_type"] or ""
                        )
                    yield row


class FilteringWarcReader(WarcReader):
    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        def is_header_filter(condition: api.Filter) -> bool:
            column_path = getattr(condition, "child", condition).attribute
            return len(column_path) == 1 and column_path[0] in self._fields

        self._filters = [
            condition for condition in filters if is_header_filter(condition)
        ]
        return [condition for condition in filters if not is_header_filter(condition)]


def _split_block(block: bytes, content_type: str) -> dict[str, bytes]:
    if not content_type.lower().startswith("application/http"):
        return {"payload": block}
    headers, separator, payload = block.partition(b"\r\n\r\n")
    return {"http_headers": headers + separator, "payload": payload}


@dataclass
class _WarcCommitMessage(api.WriterCommitMessage):
    names: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Writes rows in the reader's schema, mapping a column like ``x_page_id`` to ``X-Page-Id``.

    Null fields are omitted, except that the record type, ID and date get defaults. Tasks write
    hidden staging files that are renamed on commit, so task retries do not duplicate records.
    """

    def __init__(self, path: str, file_bytes: int) -> None:
        self._path, self._file_bytes = path, file_bytes
        self._date = f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, output_dir = _resolve_filesystem(self._path)
        chunks = (
            batch.slice(i, 256) for batch in iterator for i in range(0, len(batch), 256)
        )
        records = (self._encode(row) for chunk in chunks for row in chunk.to_pylist())
        names = []
        for first_record in records:
            names.append(f"part-{uuid.uuid4().hex}.warc.gz")
            filesystem.create_dir(output_dir)
            staging_path = f"{output_dir}/.{names[-1]}"
            n_bytes = 0
            with filesystem.open_output_stream(
                staging_path, compression=None, buffer_size=1 << 20
            ) as file:
                for record in chain([first_record], records):
                    n_bytes += file.write(record)
                    if n_bytes >= self._file_bytes:
                        break
        return _WarcCommitMessage(names)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, output_dir = _resolve_filesystem(self._path)
        filesystem.create_dir(output_dir)
        for name in chain.from_iterable(message.names for message in messages):
            filesystem.move(f"{output_dir}/.{name}", f"{output_dir}/{name}")

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, output_dir = _resolve_filesystem(self._path)
        for name in chain.from_iterable(
            message.names for message in messages if message
        ):
            filesystem.delete_file(f"{output_dir}/.{name}")

    def _encode(self, row: dict) -> bytes:
        block = b"".join(row.pop(column, None) or b"" for column in _BLOCK_COLUMNS)
        non_null_values = {
            column: value for column, value in row.items() if value is not None
        }
        if "record_id" not in non_null_values:
            non_null_values["record_id"] = f"<{uuid.uuid4().urn}>"
        values = {"record_type": "resource", "date": self._date} | non_null_values
        names = (
            HEADER_COLUMNS.get(column, column.replace("_", "-").title())
            for column in values
        )
        return encode_record(dict(zip(names, values.values())), block)
