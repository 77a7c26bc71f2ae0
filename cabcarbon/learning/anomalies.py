"""Detect trips that pass every cleaning rule but have inconsistent distance, duration or fare."""

from pyspark.sql import DataFrame

from cabcarbon.learning.group_means import (
    LOG_MILES,
    ZONE_PAIR,
    fit_group_means,
    log_bucket_sql,
)
from cabcarbon.operators.facts import with_timing
from cabcarbon.session import run_concurrently

ANOMALY_THRESHOLD = 6.0

# Each metric's log-scale target and the feature groups that predict it. Duration and fare are
# normalised per mile, with small offsets for fixed trip overhead, so distances too rare to have
# their own group are still compared with the typical pace and price.
_METRIC_SPECS = {
    "distance": (LOG_MILES, (ZONE_PAIR, ("pulocationid",))),
    "duration": (
        "if(dropoff_ts IS NULL, NULL, ln((1 + trip_duration_minutes) / (0.5 + trip_distance)))",
        (("distance_band", "hour_of_day"), ("hour_of_day",)),
    ),
    "fare": (
        "if(abs(fare_amount) < double('infinity'),"
        " ln((1 + abs(fare_amount)) / (1.5 + trip_distance)), NULL)",
        (("distance_band", "ratecodeid", "year(pickup_ts)"), ("ratecodeid",)),
    ),
}

# In a smaller group, an outlier would mask itself by dominating the group mean.
_MIN_GROUP_ROWS = 5
# 90% of a standard normal distribution lies within 1.645 of zero.
_NORMAL_SHARE, _NORMAL_REACH = 0.9, 1.645
# Keeps scores bounded when most trips are exact duplicates with zero residuals.
_MIN_SCALE = 0.25


def score_trips(trips: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Score how far each trip's distance, duration and fare deviate from their predicted values.

    Distance is predicted from the route, duration from distance and hour, and fare from distance
    and tariff. ``distance_z``, ``duration_z`` and ``fare_z`` are robust z-scores, or null if the
    metric is missing. ``anomaly_score`` is the largest absolute z-score, and ``is_suspect`` flags
    scores above ``threshold``. ``oddest_reading`` names the highest-scoring metric, except that it
    is set to distance when duration and fare both deviate strongly in the same direction.
    """
    features = with_timing(trips).selectExpr(
        "*",
        f"{log_bucket_sql('trip_distance', 8)} AS distance_band",
        *(f"{target} AS log_{name}" for name, (target, _) in _METRIC_SPECS.items()),
    )
    models = run_concurrently(
        trips.sparkSession,
        lambda name: fit_group_means(
            features, f"log_{name}", _METRIC_SPECS[name][1], _MIN_GROUP_ROWS
        ),
        list(_METRIC_SPECS),
    )
    for name, model in zip(_METRIC_SPECS, models):
        features = model.predict(features, f"usual_{name}")

    residuals = {
        name: f"(log_{name} - usual_{name}) / usual_{name}_spread"
        for name in _METRIC_SPECS
    }
    scales = _estimate_residual_scales(features, residuals)
    abs_z_scores = [f"abs({name}_z)" for name in _METRIC_SPECS]
    cases = " ".join(
        f"WHEN abs({name}_z) = anomaly_score THEN '{name}'" for name in _METRIC_SPECS
    )
    is_distance_error = f"duration_z * fare_z > 0 AND least(abs(duration_z), abs(fare_z)) > {threshold / 2}"
    return (
        features.selectExpr(
            *trips.columns,
            *(
                f"{sql} / {scales[name]:.2f}D AS {name}_z"
                for name, sql in residuals.items()
            ),
        )
        .selectExpr("*", f"greatest(0D, {', '.join(abs_z_scores)}) AS anomaly_score")
        .selectExpr(
            "*",
            f"CASE WHEN {is_distance_error} THEN 'distance' {cases} END AS oddest_reading",
            f"anomaly_score > {threshold} AS is_suspect",
        )
    )


def _estimate_residual_scales(
    df: DataFrame, residuals: dict[str, str]
) -> dict[str, float]:
    """Estimate a robust standard deviation for each metric's residuals.

    Outliers inflate the fitted variances, and heavy duplication would bias a median towards zero.
    A high quantile is robust to both.
    """
    quantiles = df.selectExpr(
        *(
            f"percentile_approx(abs({sql}), {_NORMAL_SHARE}, 1000)"
            for sql in residuals.values()
        )
    ).first()
    return {
        name: max((q or 0) / _NORMAL_REACH, _MIN_SCALE)
        for name, q in zip(residuals, quantiles)
    }
