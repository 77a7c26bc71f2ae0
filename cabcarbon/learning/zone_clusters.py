"""Cluster pickup zones by their hourly trip distribution."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.session import checkpoint, run_concurrently

_HOURS = range(24)
_MAX_ITERATIONS = 300


def build_zone_profiles(trips: DataFrame, min_trips: int = 20) -> DataFrame:
    """Return ``peak_hour`` and ``profile`` (hourly shares) per zone with at least ``min_trips``."""
    hourly_counts = ", ".join(f"sum(if(hour = {hour}, count, 0))" for hour in _HOURS)
    return (
        trips.where("pulocationid IS NOT NULL")
        .groupBy("pulocationid", F.hour("pickup_ts").alias("hour"))
        .count()
        .groupBy("pulocationid")
        .agg(
            F.expr("sum(count) AS n_trips"), F.expr(f"array({hourly_counts}) AS counts")
        )
        .where(f"n_trips >= {min_trips}")
        .selectExpr(
            "pulocationid",
            "n_trips",
            "size(counts) - array_position(reverse(counts), array_max(counts)) AS peak_hour",
            "transform(counts, n -> coalesce(n / n_trips, 0)) AS profile",
        )
    )


def cluster_zones(
    profiles: DataFrame, n_clusters: int = 4, n_init: int = 4
) -> DataFrame:
    """Add each zone's k-means ``cluster_id`` and its ``centre_distance``, and drop the profile.

    K-means runs to convergence from ``n_init`` seeds, and the lowest-cost model is kept.
    ``n_clusters`` must be at least 2 and is capped at the number of distinct profiles.
    """
    profiles = checkpoint(profiles)
    n_clusters = min(n_clusters, profiles.select("profile").distinct().count())
    if n_clusters < 2:
        return profiles.selectExpr(
            "* EXCEPT (profile)", "0 AS cluster_id", "0D AS centre_distance"
        )

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            featuresCol="profile",
            predictionCol="cluster_id",
            k=n_clusters,
            seed=seed,
            initSteps=n_clusters,
            tol=1e-12,
            maxIter=_MAX_ITERATIONS,
        ).fit(profiles)

    models = run_concurrently(profiles.sparkSession, fit_kmeans, range(n_init))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = ", ".join(
        f"array({', '.join(f'{share!r}D' for share in centroid.tolist())})"
        for centroid in best_model.clusterCenters()
    )
    sq_diffs = f"zip_with(profile, array({centroids})[cluster_id], (a, b) -> (a - b) * (a - b))"
    return best_model.transform(profiles).selectExpr(
        "* EXCEPT (profile)",
        f"sqrt(reduce({sq_diffs}, 0D, (a, b) -> a + b)) AS centre_distance",
    )
