"""Conform DataFrames with varying source schemas to a fixed target schema."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from cabcarbon.schema import Service
from cabcarbon.sql_text import identifier, string


def _safe_cast_sql(source_field: StructField | None, target_type: DataType) -> str:
    """Build SQL that casts a column to the target type, yielding null where the cast fails."""
    if source_field is None:
        return f"CAST(NULL AS {target_type.simpleString()})"
    expr = identifier(source_field.name)
    if source_field.dataType == target_type:
        return expr
    match source_field.dataType, target_type:
        case DecimalType() | StringType(), IntegralType():
            expr = f"bround(try_cast({expr} AS decimal(38, 18)))"
        case FractionalType(), IntegralType():
            expr = f"rint({expr})"
        case TimestampType(), TimestampNTZType():
            expr = f"TIMESTAMP_NTZ '1970-01-01' + unix_micros({expr}) * INTERVAL 1 MICROSECOND"
    return f"try_cast({expr} AS {target_type.simpleString()})"


def _build_cast_expressions(df: DataFrame, schema: StructType) -> dict[str, str]:
    source_fields = {field.name.lower(): field for field in df.schema}
    return {
        f.name: _safe_cast_sql(source_fields.get(f.name.lower()), f.dataType)
        for f in schema
    }


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema`` from ``df``, matching names case-insensitively.

    Missing columns become null and extra ones are dropped. Casts to integer types round half to
    even. A value that cannot be cast, such as NaN in an integer column, becomes null.
    Timezone-aware timestamps are read as UTC, which is how older writers store local time.
    """
    cast_exprs = _build_cast_expressions(df, schema)
    return df.selectExpr(
        *(f"{sql} AS {identifier(name)}" for name, sql in cast_exprs.items())
    )


def standardize(
    df: DataFrame, service: Service, *lineage_fields: StructField
) -> DataFrame:
    """Convert one service's rows to the schema shared by both services.

    The result has ``taxi_type``, the ``lineage_fields``, and the 19 trip columns with the
    timestamps named ``pickup_ts`` and ``dropoff_ts``.
    """
    aliases = {service.pickup: "pickup_ts", service.dropoff: "dropoff_ts"}
    cast_exprs = _build_cast_expressions(
        df, StructType([*lineage_fields, *service.schema()])
    )
    return df.selectExpr(
        f"{string(service.name)} AS taxi_type",
        *(
            f"{sql} AS {identifier(aliases.get(name, name))}"
            for name, sql in cast_exprs.items()
        ),
    )
