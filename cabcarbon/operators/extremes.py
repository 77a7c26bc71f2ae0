"""Key metrics per service: the highest-CO2 trip and the highest- and lowest-CO2 time buckets."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.frames import union_all
from cabcarbon.functions.clock import pickup_date
from cabcarbon.functions.measures import calendar_features, date_features, weekday_label
from cabcarbon.functions.numbers import round_for_comparison
from cabcarbon.operators.series import totals
from cabcarbon.schema import SERVICE_NAMES

LARGEST_TRIP_COLUMNS = (
    "taxi_type",
    "pickup_ts",
    "trip_distance",
    "avg_mph",
    "trip_co2_kgs",
)

# Mean CO2 values that are equal to this many decimal places are treated as ties.
TIE_DECIMALS = 9


@dataclass(frozen=True)
class BucketKind:
    """A calendar dimension to group by: its name, feature column and tag in output column names."""

    name: str
    column: str
    tag: str


HOUR = BucketKind("hour", "hour_of_day", "hour")
WEEKDAY = BucketKind("dow", "day_of_week", "dow")
WEEK = BucketKind("week", "week_of_year", "woy")
MONTH = BucketKind("month", "month_of_year", "moy")
BUCKET_KINDS = (HOUR, WEEKDAY, WEEK, MONTH)


def largest_co2_trip(
    trips: DataFrame, services: Sequence[str] = SERVICE_NAMES
) -> DataFrame:
    """Return each service's highest-CO2 trip, breaking ties by earliest pickup, then other columns.

    An ungrouped ``min`` per service keeps one row per task. A ranking window, or a ``min`` over
    row structs grouped by service, would sort every partition.
    """
    row_sql = f"struct({', '.join(trips.columns)})"
    top_sql = f"min(struct(trip_co2_kgs IS NULL, -trip_co2_kgs, pickup_ts, {row_sql} AS trip)).trip"
    top_trips = union_all(
        trips.where(F.col("taxi_type") == name).selectExpr(f"{top_sql} AS trip")
        for name in services
    )
    return top_trips.where("trip IS NOT NULL").select("trip.*")


def hourly_totals(trips: DataFrame) -> DataFrame:
    """Sum CO2 and count trips with non-null CO2 per service, ``pickup_date`` and ``hour_of_day``.

    Every calendar bucket can be rolled up from whole hours, so a single scan is enough. The output
    size depends only on the date range.
    """
    hour = F.expr("CAST(hour(pickup_ts) AS bigint) AS hour_of_day")
    return totals(trips, "taxi_type", pickup_date(), hour).drop(
        "n_trips", "total_miles"
    )


def avg_co2_by_bucket(
    hourly: DataFrame, by: Sequence[str] = ("taxi_type",)
) -> DataFrame:
    """Compute mean CO2 per trip for each ``bucket_kind`` and ``bucket`` from hourly totals."""
    stack_args = ", ".join(f"'{kind.name}', {kind.column}" for kind in BUCKET_KINDS)
    return (
        hourly.withColumns(date_features("pickup_date"))
        .selectExpr(
            "*", f"stack({len(BUCKET_KINDS)}, {stack_args}) AS (bucket_kind, bucket)"
        )
        .groupBy(*by, "bucket_kind", "bucket")
        .agg(F.expr("try_divide(sum(total_co2_kg), sum(n_measured)) AS avg_co2"))
    )


def rank_buckets(
    bucket_means: DataFrame, by: Sequence[str] = ("taxi_type",)
) -> DataFrame:
    """Rank the buckets of each kind by mean CO2, descending (``r_desc``) and ascending (``r_asc``).

    Ties share a rank, and null means rank last in both directions.
    """
    window = Window.partitionBy(*by, "bucket_kind")
    rounded_mean = round_for_comparison("avg_co2", TIE_DECIMALS)
    return bucket_means.withColumns(
        {
            "r_desc": F.rank().over(window.orderBy(rounded_mean.desc_nulls_last())),
            "r_asc": F.rank().over(window.orderBy(rounded_mean.asc_nulls_last())),
        }
    )


def bucket_extremes(bucket_means: DataFrame) -> DataFrame:
    """Return the top (``heavy``) and bottom (``light``) bucket and mean CO2 per service and kind.

    Ties resolve to the highest bucket number.
    """
    return (
        rank_buckets(bucket_means)
        .groupBy("taxi_type", "bucket_kind")
        .agg(
            F.expr(
                "max(struct(bucket, avg_co2)) FILTER (WHERE r_desc = 1) AS heaviest"
            ),
            F.expr("max(struct(bucket, avg_co2)) FILTER (WHERE r_asc = 1) AS lightest"),
        )
        .selectExpr(
            "taxi_type",
            "bucket_kind",
            "heaviest.bucket AS heavy",
            "heaviest.avg_co2 AS heavy_avg_co2",
            "lightest.bucket AS light",
            "lightest.avg_co2 AS light_avg_co2",
        )
    )


def get_extremes_for_kind(trips: DataFrame, kind: BucketKind) -> DataFrame:
    """Return each service's extremes for one bucket kind, in columns named with the kind's tag."""
    bucket_means = trips.groupBy(
        "taxi_type",
        F.lit(kind.name).alias("bucket_kind"),
        calendar_features("pickup_ts")[kind.column].alias("bucket"),
    ).agg(F.expr("avg(trip_co2_kgs) AS avg_co2"))
    return (
        bucket_extremes(bucket_means)
        .selectExpr(
            "taxi_type",
            f"heavy AS heavy_{kind.tag}",
            f"heavy_avg_co2 AS heavy_{kind.tag}_avg_co2",
            f"light AS light_{kind.tag}",
            f"light_avg_co2 AS light_{kind.tag}_avg_co2",
        )
        .orderBy("taxi_type")
    )


def summarize_extremes(largest_trips: DataFrame, extremes: DataFrame) -> DataFrame:
    """Combine :func:`largest_co2_trip` and :func:`bucket_extremes` into one row per service."""

    def build_bucket_column(kind: BucketKind, extreme: str) -> Column:
        bucket = F.expr(f"max({extreme}) FILTER (WHERE bucket_kind = '{kind.name}')")
        if kind == WEEKDAY:
            return weekday_label(bucket).alias(f"{extreme}_day")
        return bucket.alias(f"{extreme}_{kind.name}")

    pivoted = extremes.groupBy("taxi_type").agg(
        *(
            build_bucket_column(kind, extreme)
            for kind in BUCKET_KINDS
            for extreme in ("heavy", "light")
        )
    )
    trips = largest_trips.selectExpr(
        "taxi_type", "trip_co2_kgs AS largest_co2_kg", "pickup_ts AS largest_pickup_ts"
    )
    return trips.join(pivoted, "taxi_type").orderBy("taxi_type")
