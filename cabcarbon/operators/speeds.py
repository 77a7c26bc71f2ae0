"""Speed statistics that are robust to the outliers left after cleaning."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.frames import broadcast_if_small, create_small_dataframe
from cabcarbon.functions.measures import service_index
from cabcarbon.functions.numbers import magnitude_bucket
from cabcarbon.operators.ordering import exact_median
from cabcarbon.schema import SERVICE_NAMES
from cabcarbon.session import stash

# Speeds are clipped per cell, where a cell is one (service, hour of day) group.
_HOURS_PER_DAY = 24

# Keeps rounding error from discarding a speed that lies exactly on the clipping threshold.
_TOLERANCE_MPH = 1e-9
_INITIAL_RESOLUTION = 16
_NUM_SUB_BANDS = 1_024


def _mph_or_null() -> Column:
    """Return the speed, or null for a non-positive duration, which a filter would compute twice."""
    return F.expr("if(trip_seconds > 0, avg_mph, NULL) AS mph")


def hour_weekday_profile(trips: DataFrame) -> DataFrame:
    """Compute mean CO2 and exact median speed of enriched trips per service, weekday and hour."""
    group_keys = ["taxi_type", "day_of_week", "hour_of_day"]
    median_speeds = exact_median(
        trips.select(*group_keys, _mph_or_null()), group_keys, "mph"
    )
    return (
        trips.groupBy(*group_keys)
        .agg(F.expr("count(*) AS n_trips"), F.expr("avg(trip_co2_kgs) AS avg_co2"))
        .join(
            median_speeds.selectExpr(*group_keys, "median AS median_mph"),
            group_keys,
            "left",
        )
    )


def clip_speeds(trips: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Compute mean speed per service and hour, before and after iterative sigma clipping.

    Each iteration drops speeds more than ``sigmas`` standard deviations from the mean of those
    remaining, until convergence. Iterations run on aggregated speed bands, whose number does not
    depend on the trip count. Only bands that straddle a clipping threshold are split and
    re-aggregated, until every band is fully kept or fully dropped, which makes the result exact.
    """
    cell_id = (service_index() * _HOURS_PER_DAY + F.col("hour_of_day")).cast("int")
    speeds = stash(
        trips.where("trip_distance IS NOT NULL")
        .groupBy(cell_id.alias("cell"), _mph_or_null())
        .agg(F.expr("count_if(trip_seconds > 0) AS n_trips"))
        .where("n_trips > 0")
    )
    band_index = magnitude_bucket(F.col("mph"), _INITIAL_RESOLUTION)
    bands = _aggregate_bands(speeds, F.expm1(band_index / _INITIAL_RESOLUTION))
    while True:
        results = {
            cell: _sigma_clip_bands(group, sigmas)
            for cell, group in bands.groupby("cell")
        }
        to_split = [label for _, labels in results.values() for label in labels]
        if not to_split:
            break
        bands = pd.concat(
            [bands.drop(to_split), _split_bands(speeds, bands.loc[to_split])],
            ignore_index=True,
        )
    rows = [
        (SERVICE_NAMES[cell // _HOURS_PER_DAY], cell % _HOURS_PER_DAY)
        + (
            *_count_and_mean(bands[bands.cell == cell]),
            *_count_and_mean(inliers),
            inliers.high.max(),
        )
        for cell, (inliers, _) in results.items()
    ]
    return create_small_dataframe(
        trips.sparkSession,
        rows,
        "taxi_type string, hour_of_day bigint, n_trips bigint, raw_mean_mph double,"
        " n_kept bigint, mean_mph double, max_mph double",
    )


def _aggregate_bands(
    speeds: DataFrame, centre: Column, *extra_keys: str
) -> pd.DataFrame:
    """Compute count, range, mean and sum of squared deviations (``scatter``) per ``centre``."""
    offset_sum = "sum(n_trips * (mph - centre))"
    squared_sum = "sum(n_trips * pow(mph - centre, 2))"
    return (
        speeds.withColumn("centre", centre)
        .groupBy("cell", "centre", *extra_keys)
        .agg(
            F.expr("sum(n_trips) AS n"),
            F.expr("min(mph) AS low"),
            F.expr("max(mph) AS high"),
            F.expr(f"{offset_sum} / sum(n_trips) AS offset"),
            F.expr(f"{squared_sum} AS squares"),
        )
        .selectExpr(
            "cell",
            "n",
            "low",
            "high",
            "least(greatest(centre + offset, low), high) AS mph",
            "if(low < high, greatest(squares - n * offset * offset, 0), 0) AS scatter",
        )
        .toArrow()
        .to_pandas()
    )


def _split_bands(speeds: DataFrame, bands: pd.DataFrame) -> pd.DataFrame:
    bounds = list(bands[["cell", "low", "high"]].itertuples(index=False))
    ranges = create_small_dataframe(
        speeds.sparkSession, bounds, "cell int, first double, last double"
    )
    joined = speeds.join(broadcast_if_small(ranges, len(bounds)), "cell")
    width = f"((last - first) / {_NUM_SUB_BANDS})"
    centre = F.expr(f"first + rint((mph - first) / {width}) * {width}")
    return _aggregate_bands(joined.where("mph BETWEEN first AND last"), centre, "first")


def _count_and_mean(bands: pd.DataFrame) -> tuple[int, float]:
    return bands.n.sum(), np.average(bands.mph, weights=bands.n)


def _sigma_clip_bands(
    bands: pd.DataFrame, sigmas: float
) -> tuple[pd.DataFrame, pd.Index]:
    """Clip a cell's bands by mean; return inliers and labels of bands straddling a threshold."""
    n, low, high, mph, scatter = (
        bands[["n", "low", "high", "mph", "scatter"]].to_numpy().T
    )
    is_inlier = np.ones(len(n), bool)
    needs_split = np.zeros(len(n), bool)
    while True:
        mean = np.average(mph[is_inlier], weights=n[is_inlier])
        variance = (scatter + n * (mph - mean) ** 2)[is_inlier].sum() / n[
            is_inlier
        ].sum()
        threshold = sigmas * np.sqrt(variance) + _TOLERANCE_MPH
        low_sign, high_sign, outlier_sign = (
            np.sign(speed - mean) * (abs(speed - mean) > threshold)
            for speed in (low, high, mph)
        )
        needs_split |= is_inlier & (low_sign != high_sign)
        if not outlier_sign[is_inlier].any() or outlier_sign[is_inlier].all():
            return bands[is_inlier], bands.index[needs_split]
        is_inlier &= outlier_sign == 0
