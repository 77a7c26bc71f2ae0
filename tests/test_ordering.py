import random
import statistics

import pytest
from pyspark.sql import functions as F

from cabcarbon.frames import create_small_dataframe
from cabcarbon.functions.numbers import magnitude_bucket
from cabcarbon.operators.fleet import ride_pooling_savings
from cabcarbon.operators.ordering import exact_median, with_positions
from cabcarbon.plans.dataset import TripDataset
from cabcarbon.queries.what_if import RIDE_POOLING_SAVINGS_SQL
from tests.compare import assert_matches_sql

_rng = random.Random(7)
GROUPS = {
    "single": [4.0],
    "two far apart": [1.0, 1e9],
    "all equal": [2.5] * 40,
    "middle between two runs": [1.0] * 20 + [1.0000001] * 20,
    "around zero": [_rng.uniform(-5, 5) for _ in range(101)],
    "packed into one band": [3 + _rng.random() * 1e-12 for _ in range(300)] + [3.01],
    "hot value": [7.0] * 200 + [_rng.lognormvariate(2, 0.05) for _ in range(400)],
    "wide": [_rng.lognormvariate(0, 20) for _ in range(200)],
}
ROWS = [(name, value) for name, values in GROUPS.items() for value in values]


@pytest.mark.parametrize("max_sorted_rows", [1, 1_000])
def test_median_is_exact_regardless_of_refinement_passes(spark, max_sorted_rows):
    df = create_small_dataframe(
        spark, [*ROWS, ("single", None), ("nulls", None)], "name string, x double"
    )
    actual = exact_median(df, ["name"], "x", max_sorted_rows).collect()
    assert sorted(actual) == sorted(
        (name, len(values), statistics.median(values))
        for name, values in GROUPS.items()
    )


@pytest.mark.parametrize("max_sorted_rows", [1, 50, 1_000_000])
def test_positions_are_exact_regardless_of_skew_threshold(spark, max_sorted_rows):
    df = create_small_dataframe(spark, ROWS, "name string, x double").selectExpr(
        "*", "1L AS n_trips"
    )
    ranked_df = with_positions(
        df, ["name"], magnitude_bucket(F.col("x"), 8), ["x"], max_sorted_rows
    )
    actual = [
        (row.name, position, row.x)
        for row in ranked_df.collect()
        for position in range(row.n_before, row.n_before + row.n_trips)
    ]
    assert sorted(actual) == sorted(
        (name, *ranked_value)
        for name, values in GROUPS.items()
        for ranked_value in enumerate(sorted(values))
    )


@pytest.mark.parametrize("max_broadcast_rows", [0, 1_000])
def test_ride_pooling_matches_sql_when_large_groups_are_split(
    spark, odd_data, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr("cabcarbon.frames.MAX_BROADCAST_ROWS", max_broadcast_rows)
    dataset = TripDataset(spark, odd_data)
    savings_df = ride_pooling_savings(
        dataset.trips(), dataset.rates(), max_sorted_rows=3
    )
    assert_matches_sql(savings_df, RIDE_POOLING_SAVINGS_SQL, odd_data)
