"""Readers for CSV files with a header, such as the manually maintained vehicle list."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from cabcarbon.session import session_with

# Standard CSV escapes a quote by doubling it. A null sentinel that never occurs in the data
# prevents "" from being read as null; unquoted empty fields are still null.
_OPTIONS = {"header": True, "escape": '"', "nullValue": "\0null"}


def scan_csv(
    spark: SparkSession,
    path: str,
    string_columns: Collection[str] = (),
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV with schema inference, keeping ``string_columns`` as raw strings.

    Timestamps without a zone are read as ``TIMESTAMP_NTZ``, regardless of the session time zone.
    Set ``multi_line`` only if quoted fields contain line breaks, as it makes files unsplittable.
    """
    options = _OPTIONS | {"multiLine": multi_line}
    ntz_session = session_with(spark, {"spark.sql.timestampType": "TIMESTAMP_NTZ"})
    fields = [
        (
            StructField(field.name, StringType())
            if field.name.lower() in string_columns
            else field
        )
        for field in ntz_session.read.csv(path, inferSchema=True, **options).schema
    ]
    return spark.read.csv(path, schema=StructType(fields), **options)


def read_vehicles(spark: SparkSession, path: str) -> DataFrame:
    """Read the vehicle list as strings, since inference would parse a rate of "12d" as a number."""
    return spark.read.csv(path, multiLine=True, **_OPTIONS)
