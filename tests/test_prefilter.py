import pytest
from pyspark.sql import functions as F

from cabcarbon.prefilter import KeyFilter


@pytest.mark.parametrize("max_bitmaps, most_others", [(1, 0.5), (1_000, 0.02)])
def test_results_are_exact_regardless_of_bitmap_saturation(
    spark, monkeypatch, max_bitmaps, most_others
):
    monkeypatch.setattr("cabcarbon.prefilter.MAX_BITMAPS", max_bitmaps)
    df = spark.range(100_001).selectExpr("nullif(id, 0) AS id")
    key = F.col("id")
    key_filter = KeyFilter(df.where("id IS NULL OR id % 5 = 0"))
    count_exprs = "count(*)", "count_if(id % 5 = 0)"
    assert key_filter.among(df, key).selectExpr(*count_exprs).first() == (
        20_000,
        20_000,
    )
    assert key_filter.without(df, key).selectExpr(*count_exprs).first() == (80_001, 0)
    assert 20_000 < key_filter.possible(df, key).count() < 20_000 + most_others * 80_000


def test_empty_key_filter_matches_no_rows(spark):
    key_filter = KeyFilter(spark.range(0))
    df = spark.range(3)
    assert key_filter.possible(df, F.col("id")).count() == 0
    assert key_filter.without(df, F.col("id")).count() == 3
