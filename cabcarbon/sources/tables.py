"""Schemas and readers for input tables, stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from cabcarbon.schema import GREEN, REVISION, SOURCE_MONTH, YELLOW

# Columns with a wider type in reissued files than in the original files.
_REISSUED_TYPES = {
    "passenger_count": DoubleType(),
    "ratecodeid": DoubleType(),
    "payment_type": LongType(),
}

# Read schema for each table. Missing columns are read as null; extra columns are ignored.
TABLE_SCHEMAS = {
    "yellow_trips": YELLOW.schema(SOURCE_MONTH),
    "green_trips": GREEN.schema(SOURCE_MONTH),
    "yellow_reissues": StructType(
        [
            StructField(field.name, _REISSUED_TYPES.get(field.name, field.dataType))
            for field in YELLOW.schema(SOURCE_MONTH, REVISION)
        ]
    ),
    "vehicle_emissions": StructType(
        [
            StructField("vehicle_type", StringType()),
            StructField("co2_grams_per_mile", StringType()),
            StructField("vehicle_year_avg", IntegerType()),
        ]
    ),
    "taxi_zones": StructType(
        [
            StructField("locationid", LongType()),
            StructField("borough", StringType()),
            StructField("zone_name", StringType()),
        ]
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table using the merged schema of its files."""
    return spark.read.option("mergeSchema", True).parquet(f"{data_dir}/{name}.parquet")
