import numpy as np
import pytest

from cabcarbon.frames import create_small_dataframe
from cabcarbon.operators.speeds import clip_speeds
from cabcarbon.queries.time_series import speed_outlier_clipping
from tests.compare import query_sql_layers


def compute_expected_clipped_stats(speeds):
    inliers = speeds = np.asarray(speeds)
    while not (
        inlier_mask := abs(inliers - inliers.mean()) <= 3 * inliers.std() + 1e-9
    ).all():
        inliers = inliers[inlier_mask]
    return len(speeds), speeds.mean(), len(inliers), inliers.mean(), inliers.max()


@pytest.mark.parametrize("dataset", ["medium_data", "odd_data"])
def test_clipping_matches_brute_force(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    trips = query_sql_layers(
        "FROM trips WHERE seconds > 0 AND trip_distance IS NOT NULL", data_dir
    )
    groups = trips.groupby(["taxi_type", "hour_of_day"])["avg_mph"]
    actual = {
        row[:2]: row[2:] for row in speed_outlier_clipping(spark, data_dir).collect()
    }
    assert actual == {
        key: pytest.approx(compute_expected_clipped_stats(speeds), rel=1e-10)
        for key, speeds in groups
    }


@pytest.mark.parametrize(
    "speeds",
    [
        [12.0],
        [0.1] * 1_000,
        [10.0] * 9 + [20.0],
        [20.0] * 50 + [20.0000001] * 50 + [20.00001, 360_000.0],
        [3.0**power for power in range(25)],
    ],
    ids=["single", "all equal", "exactly on the limit", "nearly equal", "many passes"],
)
def test_clipping_handles_edge_cases(spark, speeds):
    trips_df = create_small_dataframe(
        spark, [(speed,) for speed in speeds], "avg_mph double"
    ).selectExpr(
        "*",
        "'GREEN' AS taxi_type",
        "8L AS hour_of_day",
        "60 AS trip_seconds",
        "1 AS trip_distance",
    )
    assert clip_speeds(trips_df).first()[2:] == pytest.approx(
        compute_expected_clipped_stats(speeds), rel=1e-12
    )
