import math
from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from cabcarbon.frames import create_small_dataframe
from cabcarbon.operators.conform import conform_schema


def test_matches_columns_by_name_ignoring_case_and_order(spark):
    source_df = create_small_dataframe(
        spark, [("x", 1.25, 2)], "`a.note` string, Airport_Fee double, VendorID int"
    )
    target_schema = StructType.fromDDL(
        "vendorid bigint, extra double, airport_fee double"
    )
    conformed_df = conform_schema(source_df, target_schema)
    assert conformed_df.schema.simpleString() == target_schema.simpleString()
    assert tuple(conformed_df.first()) == (2, None, 1.25)


@pytest.mark.parametrize(
    ("source_type", "values", "expected"),
    [
        ("double", [0.5, 0.6, 1.5, 2.5, -0.6], [0, 1, 2, 2, -1]),
        ("double", [math.nan, math.inf, 2_147_483_647.5, None], [None] * 4),
        ("bigint", [7, 2**31], [7, None]),
        ("decimal(4, 1)", [Decimal("2.5"), Decimal("3.5")], [2, 4]),
        ("string", ["3", "2.5", "many"], [3, 2, None]),
    ],
)
def test_integer_cast_rounds_half_to_even_or_returns_null(
    spark, source_type, values, expected
):
    source_df = create_small_dataframe(
        spark, [(value,) for value in values], f"n {source_type}"
    )
    conformed_df = conform_schema(source_df, StructType.fromDDL("n int"))
    assert [row.n for row in conformed_df.collect()] == expected


def test_timestamp_ntz_cast_preserves_utc_wall_clock_time(spark):
    naive_ts = datetime(2024, 3, 10, 2, 30, 0, 5)
    source_df = create_small_dataframe(
        spark, [(naive_ts.replace(tzinfo=UTC),)], "at timestamp"
    )
    assert (
        conform_schema(source_df, StructType.fromDDL("at timestamp_ntz")).first().at
        == naive_ts
    )
