"""Detect trips recorded more than once, as exact duplicates or as fare reversals.

Rows are repartitioned before comparison, so each task handles about ``ROWS_PER_TASK`` rows
regardless of table or file size. Only hot keys are pre-aggregated before the shuffle, so that
their duplicates do not skew a single task.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.frames import broadcast_if_small
from cabcarbon.functions.clock import pickup_year
from cabcarbon.operators.facts import with_co2
from cabcarbon.prefilter import KeyFilter
from cabcarbon.schema import ROUTE_COLUMNS, TRIP_COLUMNS
from cabcarbon.session import checkpoint, checkpoint_and_count

# Duplicates match on these columns. Null equals null, NaN equals NaN, and strings match exactly.
DEDUP_KEYS = ("taxi_type", *TRIP_COLUMNS)

ROWS_PER_TASK = 250_000
_PROBES_PER_TASK = 100

_FINGERPRINT_COLUMNS = ("row_hash_1", "row_hash_2")

# A reversal matches the trip it cancels on these columns.
_RIDE_KEYS = (
    "taxi_type",
    "vendorid",
    "pickup_ts",
    "dropoff_ts",
    *ROUTE_COLUMNS,
    "trip_distance",
)


def drop_duplicate_trips(df: DataFrame, keys: Sequence[str] = DEDUP_KEYS) -> DataFrame:
    """Deduplicate on ``keys``, adding the earliest ``source_month`` and the count ``n_copies``."""
    agg_exprs = F.expr("min(source_month) AS source_month"), F.expr(
        "count(*) AS n_copies"
    )
    return _reduce_in_bounded_tasks(
        df, keys, lambda subset: subset.groupBy(*keys).agg(*agg_exprs)
    )


def _reduce_in_bounded_tasks(
    df: DataFrame, keys: Sequence[str], reduce_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``reduce_fn``, which reduces rows by ``keys``, while bounding the rows per task.

    By default, Spark partially aggregates a whole file split before the shuffle. Here a sample
    sets the partition count and detects hot keys. It affects only performance, never the result.
    """
    fraction = min(1.0, _PROBES_PER_TASK / ROWS_PER_TASK)
    key_hash = F.xxhash64(*keys)
    key_counts = checkpoint(
        df.sample(fraction, seed=0).groupBy(key_hash.alias("_crowd")).count()
    )
    is_hot = F.col("count") >= _PROBES_PER_TASK
    n_sampled, n_hot_keys = key_counts.agg(
        F.zeroifnull(F.sum("count")), F.count_if(is_hot)
    ).first()
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(math.ceil(n_sampled / fraction / ROWS_PER_TASK), n_cores)
    if not n_hot_keys:
        return reduce_fn(df.repartition(n_partitions, *keys))
    hot_keys = broadcast_if_small(key_counts.where(is_hot).select("_crowd"), n_hot_keys)
    unskewed, skewed = (
        df.join(hot_keys, key_hash == F.col("_crowd"), how) for how in ("anti", "semi")
    )
    return reduce_fn(unskewed.repartition(n_partitions, *keys)).union(reduce_fn(skewed))


def fingerprint_columns(keys: Sequence[str] = DEDUP_KEYS) -> list[Column]:
    """Return two columns that form a 128-bit hash of the key values and their null mask."""
    null_mask = " + ".join(
        f"int({key} IS NULL) * {1 << bit}" for bit, key in enumerate(keys)
    )
    return [
        F.xxhash64(F.lit(name), F.expr(null_mask), *ordered_keys).alias(name)
        for name, ordered_keys in zip(_FINGERPRINT_COLUMNS, (keys, keys[::-1]))
    ]


def find_new_trips(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the deduplicated trips from ``incoming`` that are not in ``existing``.

    Both inputs must include :func:`fingerprint_columns`. Duplicates are identified by pickup time
    and fingerprint, so only 24 bytes per existing trip are read and shuffled.
    """
    keys = ["pickup_ts", *_FINGERPRINT_COLUMNS]
    combined = incoming.selectExpr("*", "true AS is_new").unionByName(
        existing.selectExpr(*keys, "false AS is_new"), allowMissingColumns=True
    )
    row_num = F.row_number().over(Window.partitionBy(*keys).orderBy("is_new"))
    deduped = _reduce_in_bounded_tasks(
        combined,
        keys,
        lambda subset: subset.withColumn("turn", row_num).where("turn = 1"),
    )
    return deduped.where("is_new").select(*incoming.columns)


def count_duplicates(df: DataFrame, keys: Sequence[str] = DEDUP_KEYS) -> int:
    """Count duplicate rows, excluding the first occurrence of each.

    The first pass shuffles only row hashes. Full rows are compared only where a hash repeats.
    """
    hashed = df.select(*keys, F.xxhash64(*keys).alias("row_hash"))
    hashes = hashed.select("row_hash")
    hash_counts = _reduce_in_bounded_tasks(
        hashes, ["row_hash"], lambda subset: subset.groupBy("row_hash").count()
    )
    repeated_hashes = hash_counts.where("count > 1")
    candidates, n_candidates = checkpoint_and_count(repeated_hashes)
    if not n_candidates:
        return 0
    candidates = broadcast_if_small(candidates, n_candidates)
    key_counts = hashed.join(candidates, "row_hash", "semi").groupBy(*keys).count()
    return key_counts.selectExpr("sum(count - 1)").first()[0]


def duplicate_co2_impact(trips: DataFrame, factors: DataFrame) -> DataFrame:
    """Aggregate trip counts and CO2 per service and year, before and after deduplication."""
    return (
        with_co2(drop_duplicate_trips(trips), factors)
        .groupBy("taxi_type", pickup_year())
        .agg(
            F.expr("sum(n_copies) AS n_trips"),
            F.expr("count(*) AS n_distinct"),
            F.expr("sum(n_copies * trip_co2_kgs) AS total_co2_kg"),
            F.expr("sum(trip_co2_kgs) AS distinct_co2_kg"),
        )
    )


def summarize_voided_trip_co2(trips: DataFrame, factors: DataFrame) -> DataFrame:
    """Summarize reversals, the trips they cancel and double-counted CO2 per service and year.

    Reversals match one-to-one with trips that have the same ride keys and the opposite amount.
    The pair count is therefore the smaller of the two counts, and pairs are never materialized.
    A bitmap prefilter drops most rides without a reversal before the shuffle.
    """
    ride_hash = F.xxhash64("pickup_ts", *ROUTE_COLUMNS)
    trips = KeyFilter(trips.where("total_amount < 0").select(ride_hash)).possible(
        trips, ride_hash
    )
    reversed_rides = (
        trips.groupBy(*_RIDE_KEYS, F.expr("abs(total_amount) AS amount"))
        .agg(
            F.expr("count_if(total_amount < 0) AS n_reversals"),
            F.expr(
                "least(count_if(total_amount < 0), count_if(total_amount > 0)) AS n_paired"
            ),
        )
        .where("n_reversals > 0")
    )
    return (
        with_co2(reversed_rides, factors)
        .groupBy("taxi_type", pickup_year())
        .agg(
            F.expr("sum(n_reversals) AS n_reversals"),
            F.expr("sum(n_paired) AS n_paired"),
            F.expr("sum(n_paired * trip_co2_kgs) AS double_counted_co2_kg"),
        )
    )
