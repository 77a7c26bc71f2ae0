"""Sketch- and sample-based estimates for queries that do not need exact results."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.frames import broadcast_if_small, create_small_dataframe
from cabcarbon.functions.clock import pickup_month, pickup_year
from cabcarbon.operators.facts import FACT_COLUMNS
from cabcarbon.operators.ordering import with_positions
from cabcarbon.operators.series import with_subtotal_keys
from cabcarbon.operators.zones import filter_known_routes
from cabcarbon.schema import ROUTE_COLUMNS
from cabcarbon.session import checkpoint

DEFAULT_SEED = 2015
_NUM_HASH_BUCKETS = 1_024

# Maps each measure in the quantile report to its source column.
_MEASURES = {
    "co2_kg": "trip_co2_kgs",
    "miles": "trip_distance",
    "seconds": "trip_seconds",
}


def trip_quantiles(
    trips: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 10_000
) -> DataFrame:
    """Estimate CO2, distance and duration quantiles per service and year using mergeable sketches.

    Each estimate is an observed value with a relative rank error of at most ``1 / accuracy``.
    """
    fractions = ", ".join(str(percentile / 100) for percentile in percentiles)
    quantile_exprs = [
        F.expr(
            f"percentile_approx(double({column}), array({fractions}), {accuracy}) AS {name}"
        )
        for name, column in _MEASURES.items()
    ]
    return (
        trips.groupBy("taxi_type", pickup_year())
        .agg(F.expr("count(*) AS n_trips"), *quantile_exprs)
        .unpivot(
            ["taxi_type", "pickup_year", "n_trips"],
            list(_MEASURES),
            "measure",
            "estimate",
        )
        .withColumn("pct", F.lit(list(percentiles)))
        .selectExpr("* EXCEPT (pct, estimate)", "inline(arrays_zip(pct, estimate))")
        .select("taxi_type", "pickup_year", "measure", "pct", "n_trips", "estimate")
    )


def estimate_distinct_routes(trips: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Estimate distinct routes per month, year and overall, by service and across services.

    Builds one HyperLogLog sketch per service and month, then merges the sketches for the rollups.
    The default sketch size gives a standard error of 0.8%.
    """
    monthly_sketches = (
        filter_known_routes(trips)
        .select("taxi_type", pickup_month(), F.xxhash64(*ROUTE_COLUMNS).alias("route"))
        .groupBy("taxi_type", "pickup_month")
        .agg(
            F.expr("count(*) AS n_trips"),
            F.hll_sketch_agg("route", log2_buckets).alias("routes"),
        )
    )
    return (
        with_subtotal_keys(monthly_sketches)
        .groupBy("taxi_type", "period")
        .agg(
            F.expr("sum(n_trips) AS n_trips"),
            F.expr("hll_sketch_estimate(hll_union_agg(routes)) AS approx_routes"),
        )
    )


def find_frequent_routes(trips: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of a service's trips.

    Counts are aggregated map-side and there are far fewer routes than trips. A full count is
    therefore cheaper than a frequency sketch, and ``approx_trips`` is exact.
    """
    route_counts = (
        filter_known_routes(trips).groupBy("taxi_type", *ROUTE_COLUMNS).count()
    )
    service_totals = route_counts.groupBy("taxi_type").agg(
        F.expr("sum(count) AS n_service_trips")
    )
    return (
        route_counts.join(F.broadcast(service_totals), "taxi_type")
        .where(f"count >= {min_share} * n_service_trips")
        .withColumnRenamed("count", "approx_trips")
    )


def estimate_co2_from_sample(
    trips: DataFrame, fraction: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate each service's total CO2 and its standard error from a Bernoulli sample.

    Uses the Horvitz-Thompson estimators of the total and its variance.
    """
    return (
        trips.withColumn(
            "drawn_co2", F.when(F.rand(seed) < fraction, F.col("trip_co2_kgs"))
        )
        .groupBy("taxi_type")
        .agg(
            F.expr("count(*) AS n_trips"),
            F.expr("count(drawn_co2) AS n_sampled"),
            F.expr(f"coalesce(sum(drawn_co2), 0) / {fraction} AS estimated_co2_kg"),
            F.expr(
                f"sqrt((1 - {fraction}) * coalesce(sum(drawn_co2 * drawn_co2), 0)) / {fraction}"
                " AS std_error_kg"
            ),
        )
    )


def stratified_sample(
    trips: DataFrame, size: int = 20, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``size`` trips without replacement from each service and pickup month.

    Trips in each stratum are logically ordered by row hash, with duplicates adjacent, and random
    positions are sampled. Every trip is therefore equally likely, and the sample does not depend
    on input order. One scan counts the rows per hash bucket and a second fetches the buckets that
    contain a sampled position; all other trips are never shuffled.
    """
    bucket_keys = ["taxi_type", "pickup_month", "stretch"]
    bucketed = trips.select(*FACT_COLUMNS, pickup_month()).withColumn(
        "stretch", F.pmod(F.xxhash64(*FACT_COLUMNS), F.lit(_NUM_HASH_BUCKETS))
    )
    bucket_counts = checkpoint(bucketed.groupBy(*bucket_keys).count())
    sampled_buckets = _sample_positions(bucket_counts, size, seed)
    candidates = checkpoint(
        bucketed.join(sampled_buckets, bucket_keys)
        .groupBy(*bucketed.columns, "places")
        .agg(F.expr("count(*) AS n_trips"))
    )
    sub_bucket = F.pmod(F.hash(*FACT_COLUMNS), F.lit(_NUM_HASH_BUCKETS))
    return (
        with_positions(candidates, bucket_keys, sub_bucket, [sub_bucket, *FACT_COLUMNS])
        .withColumn("place", F.explode("places"))
        .where("place BETWEEN n_before AND n_before + n_trips - 1")
        .select(*FACT_COLUMNS)
    )


def _sample_positions(bucket_counts: DataFrame, size: int, seed: int) -> DataFrame:
    """Return the hash buckets with sampled trips, and their in-bucket offsets as ``places``."""
    stratum_keys = ["taxi_type", "pickup_month"]
    positions = [
        (
            service,
            month,
            random.Random(f"{seed} {service} {month}").sample(range(n), min(n, size)),
        )
        for service, month, n in bucket_counts.groupBy(*stratum_keys)
        .sum("count")
        .collect()
    ]
    schema = "taxi_type string, pickup_month date, places array<bigint>"
    bucket_end = F.sum("count").over(
        Window.partitionBy(*stratum_keys).orderBy("stretch")
    )
    offsets_sql = "filter(transform(places, p -> p - start), p -> p >= 0 AND p < count)"
    sampled_buckets = (
        bucket_counts.withColumn("start", bucket_end - F.col("count"))
        .join(
            create_small_dataframe(bucket_counts.sparkSession, positions, schema),
            stratum_keys,
        )
        .selectExpr(*stratum_keys, "stretch", f"{offsets_sql} AS places")
        .where("size(places) > 0")
    )
    return broadcast_if_small(sampled_buckets, size * len(positions))
