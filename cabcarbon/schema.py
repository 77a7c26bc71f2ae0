"""Taxi service definitions and the standard trip schema."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Trip fields other than the two timestamps, in stored column order.
TRIP_DETAIL_FIELDS = (
    StructField("vendorid", LongType()),
    StructField("passenger_count", IntegerType()),
    StructField("trip_distance", DoubleType()),
    StructField("ratecodeid", IntegerType()),
    StructField("store_and_fwd_flag", StringType()),
    StructField("pulocationid", LongType()),
    StructField("dolocationid", LongType()),
    StructField("payment_type", IntegerType()),
    StructField("fare_amount", DoubleType()),
    StructField("extra", DoubleType()),
    StructField("mta_tax", DoubleType()),
    StructField("tip_amount", DoubleType()),
    StructField("tolls_amount", DoubleType()),
    StructField("improvement_surcharge", DoubleType()),
    StructField("total_amount", DoubleType()),
    StructField("congestion_surcharge", DoubleType()),
    StructField("airport_fee", DoubleType()),
)

# Lineage columns: the month in the source file's name and the revision of that file.
SOURCE_MONTH = StructField("source_month", DateType())
REVISION = StructField("revision", IntegerType())


def trip_schema(
    pickup_col: str = "pickup_ts", dropoff_col: str = "dropoff_ts"
) -> StructType:
    """Return the 19-column trip schema. Timestamps are local time without a time zone."""
    timestamp_fields = [
        StructField(name, TimestampNTZType()) for name in (pickup_col, dropoff_col)
    ]
    return StructType([*timestamp_fields, *TRIP_DETAIL_FIELDS])


TRIP_COLUMNS = tuple(trip_schema().names)
ROUTE_COLUMNS = ("pulocationid", "dolocationid")


@dataclass(frozen=True)
class Service:
    """A taxi service, with the names of its columns, files and tables."""

    name: str
    pickup: str
    dropoff: str

    @property
    def colour(self) -> str:
        return self.name.lower()

    @property
    def file_template(self) -> str:
        return f"{self.colour}_tripdata_{{month}}.parquet"

    @property
    def raw_table(self) -> str:
        return f"raw_{self.colour}_all"

    @property
    def clean_table(self) -> str:
        return f"{self.colour}_clean"

    @property
    def staging_view(self) -> str:
        return f"stg_{self.colour}"

    def schema(self, *extra_fields: StructField) -> StructType:
        """Return the trip schema with this service's timestamp names, plus ``extra_fields``."""
        return StructType([*trip_schema(self.pickup, self.dropoff), *extra_fields])


YELLOW = Service("YELLOW", "tpep_pickup_datetime", "tpep_dropoff_datetime")
GREEN = Service("GREEN", "lpep_pickup_datetime", "lpep_dropoff_datetime")
SERVICES = (YELLOW, GREEN)
SERVICE_NAMES = tuple(service.name for service in SERVICES)
