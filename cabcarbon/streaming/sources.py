"""Streaming sources that read Parquet files from input directories with explicit schemas."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cabcarbon.frames import union_all
from cabcarbon.operators.conform import standardize
from cabcarbon.schema import SOURCE_MONTH, Service
from cabcarbon.sources.tables import TABLE_SCHEMAS

# Process a backlog in batches of about this size, so that a restart repeats at most one batch.
BATCH_BYTES = 1 << 40


def table_stream(
    spark: SparkSession, input_dir: str, table_name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the files in ``input_dir`` using the schema of the input table ``table_name``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # By default Spark ignores a file whose modification time is a week behind the newest one.
    return reader.option("maxFileAge", "36500d").parquet(input_dir)


def trip_stream(
    spark: SparkSession,
    input_dirs: Mapping[Service, str],
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Union the trip streams of several services under standardized column names."""
    return union_all(
        standardize(
            table_stream(spark, input_dir, f"{service.colour}_trips", batch_bytes),
            service,
            SOURCE_MONTH,
        )
        for service, input_dir in input_dirs.items()
    )
