"""Builders for synthetic trip, vehicle and zone test data."""

import math
import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from cabcarbon.frames import create_small_dataframe
from cabcarbon.schema import GREEN, SOURCE_MONTH, YELLOW, Service, trip_schema
from cabcarbon.sources.tables import TABLE_SCHEMAS
from cabcarbon.sources.warehouse import Warehouse

# These rows yield emission factors of 380 (yellow) and 350 (green) grams per mile.
VEHICLES = [
    ("Yellow Sedan", "370", 2016),
    ("green-yellow van", " 3.9e2 ", 2020),
    ("GREEN_CAB", "350", None),
    ("green cab ", "350", None),
    ("green_unknown", "n/a", 2019),
    ("green import", "414,5", 2018),
    ("yellow prototype", "NaN", 2024),
    ("shuttle", "500", 2015),
    ("  ", "100", 2015),
    (None, "455", 2016),
]
ZONES = [
    (1, "North", "Mill"),
    (2, "North", "Mill"),
    (3, "Süd", "Quay"),
    (4, None, None),
]


def trip(
    pickup: str | datetime | None = "2024-06-03 08:00", seconds=1_800, **overrides
) -> dict:
    """Build a ten-mile, one-passenger yellow trip whose source month is its pickup month."""
    pickup_ts = datetime.fromisoformat(pickup) if isinstance(pickup, str) else pickup
    has_dropoff = pickup_ts is not None and seconds is not None
    return {
        "taxi_type": "YELLOW",
        "source_month": (
            pickup_ts.date().replace(day=1) if pickup_ts else date(2024, 6, 1)
        ),
        "pickup_ts": pickup_ts,
        "dropoff_ts": pickup_ts + timedelta(seconds=seconds) if has_dropoff else None,
        "vendorid": 1,
        "passenger_count": 1,
        "trip_distance": 10.0,
        "ratecodeid": 1,
        "pulocationid": 1,
        "dolocationid": 2,
        "fare_amount": 25.0,
        "total_amount": 30.0,
    } | overrides


def build_trips_df(spark: SparkSession, trips: Iterable[dict]) -> DataFrame:
    """Build a DataFrame of trips with the standardized schema."""
    schema = StructType(
        [StructField("taxi_type", StringType()), SOURCE_MONTH, *trip_schema()]
    )
    return spark.createDataFrame(
        pa.Table.from_pylist(list(trips), to_arrow_schema(schema)), schema
    )


def build_factors_df(spark: SparkSession, **factors: float) -> DataFrame:
    rows = list((factors or {"yellow": 380.0, "green": 350.0}).items())
    return create_small_dataframe(
        spark, rows, "taxi_type string, co2_grams_per_mile double"
    )


def build_trips_table(
    trips: Iterable[dict], service: Service, schema: StructType
) -> pa.Table:
    """Build an Arrow table of trips with the service's source column names."""
    rows = [
        t | {service.pickup: t["pickup_ts"], service.dropoff: t["dropoff_ts"]}
        for t in trips
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def write_monthly_file(
    output_dir: Path, month: str, trips: Iterable[dict], service: Service = YELLOW
) -> Path:
    """Write a monthly source file. The source month appears only in the file name."""
    output_dir.mkdir(parents=True, exist_ok=True)
    path = output_dir / service.file_template.format(month=month)
    pq.write_table(build_trips_table(trips, service, service.schema()), path)
    return path


def get_table_path(warehouse: Warehouse, table_name: str) -> Path:
    return Path(warehouse.location(table_name).removeprefix("file:"))


def list_parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def write_dataset(
    output_dir: Path,
    yellow_trips: Iterable[dict] = (),
    green_trips: Iterable[dict] = (),
    reissues: Iterable[dict] = (),
    vehicles: Sequence[tuple] = VEHICLES,
) -> str:
    """Write all five input tables to ``output_dir`` and return its path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, service, trips in (
        ("yellow_trips", YELLOW, yellow_trips),
        ("green_trips", GREEN, green_trips),
        ("yellow_reissues", YELLOW, reissues),
    ):
        table = build_trips_table(trips, service, TABLE_SCHEMAS[name])
        if service == GREEN:
            table = table.drop("airport_fee").append_column(
                "trip_type", table["payment_type"]
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    for name, rows in (("vehicle_emissions", vehicles), ("taxi_zones", ZONES)):
        schema = to_arrow_schema(TABLE_SCHEMAS[name])
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


_EDGE_CASE_TIMESTAMPS = (
    "2014-12-31 23:50",
    "2015-01-01 00:00",
    "2016-02-29 23:30",
    "2016-03-01 00:00:00.9",
    "2017-02-01 12:00",
    "2021-01-03 07:59:59.999999",
    "2024-03-10 02:30",
    "2024-11-03 01:30",
    "2024-12-31 23:00",
)
_EDGE_CASE_SOURCE_MONTHS = (
    date(2015, 1, 1),
    date(2016, 2, 1),
    date(2016, 3, 1),
    date(2024, 12, 1),
)
_EDGE_CASE_DURATIONS_SECONDS = (
    None,
    -1,
    0,
    0.2,
    600,
    900,
    900,
    1_800,
    1_800,
    3_600,
    86_400,
    86_400.000001,
)
_EDGE_CASE_VALUES = {
    "vendorid": (1, 1, None),
    "passenger_count": (1, 1, 1, 1, 1, 2, 112, -1, 0, None),
    "trip_distance": (
        0.01,
        1,
        1,
        1,
        1.5,
        2.5,
        7.25,
        100,
        100.01,
        0,
        -1,
        math.nan,
        None,
    ),
    "ratecodeid": (1, 1, 2, 99, None),
    "store_and_fwd_flag": ("N", "N", "Y", "n", " Y", "", "Ý", None),
    "pulocationid": (1, 1, 1, 2, 3, 4, -7, None),
    "dolocationid": (1, 2, 2, 2, 3, 4, 2**40, None),
    "payment_type": (1, 2, 0, None),
    "fare_amount": (8.0, 25.0, 0.0, -8.0, math.inf, math.nan, None),
    "total_amount": (10.0, 10.0, 12.5, 0.0, math.nan, None),
}


def generate_edge_case_trips(count: int, seed: int) -> list[dict]:
    """Generate trips from a small set of edge-case values, including duplicates and reversals."""
    rng = random.Random(seed)
    trips: list[dict] = []
    while len(trips) < count:
        pickup_ts = datetime.fromisoformat(rng.choice(_EDGE_CASE_TIMESTAMPS))
        pickup_ts += timedelta(minutes=rng.choice((0, 0, 10, 15, 30)))
        overrides = {
            name: rng.choice(options) for name, options in _EDGE_CASE_VALUES.items()
        }
        record = trip(pickup_ts, rng.choice(_EDGE_CASE_DURATIONS_SECONDS), **overrides)
        if pickup_ts.year < 2015 or rng.random() < 0.2:
            record["source_month"] = rng.choice(_EDGE_CASE_SOURCE_MONTHS)
        if rng.random() < 0.03:
            record["pickup_ts"] = None
        trips += [record] * rng.choice((1, 1, 1, 1, 2, 6))
        if record["total_amount"] == 10.0:
            trips += [record | {"total_amount": -10.0}] * rng.choice((0, 0, 0, 1, 2))
    return trips


def generate_edge_case_reissues(
    original_trips: Sequence[dict], seed: int
) -> list[dict]:
    """Generate file revisions with deleted rows, added rows and fractional passenger counts."""
    rng = random.Random(seed)
    file_revisions = [
        (_EDGE_CASE_SOURCE_MONTHS[1], 1),
        (_EDGE_CASE_SOURCE_MONTHS[1], 3),
        (_EDGE_CASE_SOURCE_MONTHS[2], 2),
        (date(2019, 7, 1), 1),
    ]
    rows = []
    for month, revision in file_revisions:
        retained_trips = [
            t
            for t in original_trips
            if t["source_month"] == month and rng.random() < 0.8
        ]
        added_trips = [
            t | {"passenger_count": rng.choice((0.5, 0.6, 1.5, 2.5, 3e12, math.nan))}
            for t in generate_edge_case_trips(60, seed + revision)
        ]
        rows += [
            t | {"source_month": month, "revision": revision}
            for t in retained_trips + added_trips
        ]
    return rows
