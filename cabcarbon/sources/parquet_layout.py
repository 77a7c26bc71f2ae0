"""Read selected columns from Parquet files using the types declared in their footers."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabcarbon.sql_text import identifier

# Matches a top-level column in the string representation of a Parquet schema.
_COLUMN_PATTERN = re.compile(
    r"^  (?P<repetition>\w+) (?P<stored>\w+)\S* (?P<name>.+?)"
    r"(?: \((?P<logical>[A-Z]\S*)\))?(?: = \d+)?(?:;| \{)$",
    re.MULTILINE,
)
_PHYSICAL_TYPES = {
    "int32": "int",
    "int64": "bigint",
    "int96": "timestamp",
    "binary": "string",
}
_LOGICAL_TYPES = {
    "DATE": "date",
    "INTEGER(32,false)": "bigint",
    "INTEGER(64,false)": "decimal(20,0)",
    "TIMESTAMP(MILLIS,true)": "timestamp",
    "TIMESTAMP(MICROS,true)": "timestamp",
    "TIMESTAMP(MILLIS,false)": "timestamp_ntz",
    "TIMESTAMP(MICROS,false)": "timestamp_ntz",
}
_NANOSECONDS = "nanoseconds"

# (name, type) pairs for the requested columns present in a file.
Layout = tuple[tuple[str, str], ...]


def parse_requested_columns(footer_schema: str, requested_schema: StructType) -> Layout:
    """Parse the requested columns from a footer, ignoring case. Other columns may have any type.

    Raises:
        OSError: If a requested column is nested or has an unsupported type.
    """
    names = {name.lower() for name in requested_schema.names}
    matches = (
        match
        for match in _COLUMN_PATTERN.finditer(footer_schema)
        if match["name"].lower() in names
    )
    return tuple(
        sorted((column["name"], _resolve_column_type(column)) for column in matches)
    )


def _resolve_column_type(column: re.Match) -> str:
    physical_type = column["stored"]
    logical_type = column["logical"] or ""
    if logical_type.startswith("DECIMAL"):
        return logical_type
    if (
        physical_type in ("group", "fixed_len_byte_array")
        or column["repetition"] == "repeated"
    ):
        raise OSError(
            f"The column {column['name']} has a type that cannot be converted"
        )
    if logical_type.startswith("TIMESTAMP(NANOS"):
        return _NANOSECONDS
    return _LOGICAL_TYPES.get(logical_type) or _PHYSICAL_TYPES.get(
        physical_type, physical_type
    )


def read_layout(spark: SparkSession, layout: Layout, paths: list[str]) -> DataFrame:
    """Read files that share a layout, flooring nanoseconds to Spark's microsecond precision."""
    columns = [
        f"{identifier(n)} {dtype.replace(_NANOSECONDS, 'bigint')}"
        for n, dtype in layout
    ]
    df = spark.read.schema(", ".join(columns) or StructType()).parquet(*paths)
    micros_sql = "({0} div 1000 - int({0} % 1000 < 0))"
    ts_sql = f"TIMESTAMP_NTZ '1970-01-01' + {micros_sql} * INTERVAL 1 MICROSECOND"
    nanos_columns = [name for name, dtype in layout if dtype == _NANOSECONDS]
    return df.withColumns(
        {name: F.expr(ts_sql.format(identifier(name))) for name in nanos_columns}
    )
