"""Exact positions and medians in groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.frames import can_broadcast, union_all
from cabcarbon.functions.numbers import magnitude_bucket
from cabcarbon.session import checkpoint, checkpoint_and_count

# Maximum number of rows from one group to sort in a single task.
MAX_SORTED_ROWS = 100_000
_SAMPLES_PER_SKEWED_GROUP = 100
_INITIAL_RESOLUTION = 16
_NUM_SUB_BANDS = 16_384


def with_positions(
    df: DataFrame,
    keys: Sequence[str],
    band: Column,
    order: Sequence[Column | str],
    max_sorted_rows: int = MAX_SORTED_ROWS,
) -> DataFrame:
    """Add ``n_before``, the sum of ``n_trips`` over the preceding rows in each group.

    Sampling detects skewed groups, those with about ``max_sorted_rows`` rows or more. Their
    duplicate rows are merged and passed to :func:`with_banded_positions`, while other groups use a
    single window. Both paths are exact, so sampling only affects performance. Sorting is fastest
    with the highest-cardinality key first.
    """
    keys = list(keys)
    fraction = min(1.0, _SAMPLES_PER_SKEWED_GROUP / max_sorted_rows)
    sample_counts = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    skewed_keys, n_skewed_keys = checkpoint_and_count(
        sample_counts.where(f"count >= {fraction * max_sorted_rows}")
    )

    def rank_with_window(subset_df: DataFrame) -> DataFrame:
        return subset_df.withColumn("n_before", _count_preceding_trips(keys, order))

    def rank_with_bands(subset_df: DataFrame) -> DataFrame:
        merged = _merge_duplicate_rows(subset_df)
        return with_banded_positions(merged, keys, band, order).drop("n_group")

    if not n_skewed_keys:
        return rank_with_window(df)
    if not can_broadcast(n_skewed_keys):
        return rank_with_bands(df)
    unskewed_df, skewed_df = (
        df.join(F.broadcast(skewed_keys), keys, how) for how in ("anti", "semi")
    )
    return rank_with_window(unskewed_df).unionByName(rank_with_bands(skewed_df))


def with_banded_positions(
    df: DataFrame, keys: Sequence[str], band: Column, order: Sequence[Column | str]
) -> DataFrame:
    """Add ``n_before``, the count of preceding trips in a group, and ``n_group``, the group total.

    Each row represents ``n_trips`` trips. Rows are ordered by ``band``, then by ``order``. Each
    band is sorted separately and only band totals are summed per group, so a large group is
    distributed over as many tasks as it has bands. Keys and bands must not be null.
    """
    banded = df.withColumn("_band", band)
    offsets = (
        banded.groupBy(*keys, "_band")
        .agg(F.expr("sum(n_trips) AS n_trips"))
        .select(
            *keys,
            "_band",
            _count_preceding_trips(keys, ["_band"]).alias("_offset"),
            F.sum("n_trips").over(Window.partitionBy(*keys)).alias("n_group"),
        )
    )
    return (
        banded.join(offsets, [*keys, "_band"], "left")
        .withColumn(
            "n_before",
            F.col("_offset") + _count_preceding_trips([*keys, "_band"], order),
        )
        .drop("_band", "_offset")
    )


def _merge_duplicate_rows(df: DataFrame) -> DataFrame:
    group_columns = [name for name in df.columns if name != "n_trips"]
    return df.groupBy(*group_columns).agg(F.expr("sum(n_trips) AS n_trips"))


def _count_preceding_trips(
    keys: Sequence[str], order: Sequence[Column | str]
) -> Column:
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("n_trips").over(running_window) - F.col("n_trips")


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    max_sorted_rows: int = MAX_SORTED_ROWS,
) -> DataFrame:
    """Compute the exact ``median`` and count ``n_values`` of a column of finite numbers per group.

    For even counts the two middle values are averaged. Nulls are ignored; keys must not be null.

    Spark's built-in ``median`` holds all of a group's values in one task. This function instead
    uses a histogram to find the band containing each median and filters later scans to that band.
    The band is subdivided while it has over ``max_sorted_rows`` values, then counted by distinct
    value. Only counts are shuffled. It usually takes two scans, or three for billions of rows in
    a group.
    """
    value = F.col("value")
    values = df.select(*keys, F.col(column).alias("value"), F.expr("1L AS n_trips"))
    candidates = values.selectExpr(
        "*", "0L AS n_below", "CAST(NULL AS bigint) AS n_values"
    )
    band = magnitude_bucket(value, _INITIAL_RESOLUTION)
    results = []
    while True:
        median_bands = checkpoint(_find_median_bands(candidates, keys, band))
        results.append(median_bands)
        unresolved = median_bands.where("median IS NULL").drop("median")
        n_unresolved, max_band_size = unresolved.selectExpr(
            "count(*)", "max(n_inside)"
        ).first()
        if not n_unresolved:
            break
        if can_broadcast(n_unresolved):
            candidates = values.join(F.broadcast(unresolved), list(keys))
        else:
            candidates = _merge_duplicate_rows(values).join(unresolved, list(keys))
        # Without coalesce Spark infers a null check, which computes the value a second time.
        candidates = candidates.where("coalesce(value BETWEEN low AND high, false)")
        if max_band_size <= max_sorted_rows:
            results.append(_find_median_bands(candidates, keys, value))
            break
        band = F.expr(f"rint((value - low) / (high - low) * {_NUM_SUB_BANDS})")
    return (
        union_all(results)
        .where("median IS NOT NULL")
        .select(*keys, "n_values", "median")
    )


def _find_median_bands(
    candidates: DataFrame, keys: Sequence[str], band: Column
) -> DataFrame:
    """Return each group's median if the histogram determines it, or else the band containing it.

    ``n_below`` counts the values already excluded as too small. ``n_values`` is the group's total
    count, and is null until the first histogram has been computed.
    """
    group_window = Window.partitionBy(*keys)
    value_count = F.sum("n_inside")
    return (
        candidates.groupBy(*keys, "n_below", "n_values", band.alias("band"))
        .agg(
            F.expr("sum(if(value IS NULL, 0, n_trips)) AS n_inside"),
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
        )
        .where("n_inside > 0")
        .withColumns(
            {
                "n_below": value_count.over(group_window.orderBy("band"))
                + F.expr("n_below - n_inside"),
                "n_values": F.coalesce("n_values", value_count.over(group_window)),
            }
        )
        .where("2 * n_below <= n_values AND 2 * (n_below + n_inside) >= n_values")
        .groupBy(*keys, "n_values")
        .agg(
            # If the median falls between two bands, both remain; average their adjacent bounds.
            F.expr(
                "if(min(high) <= max(low), (min(high) + max(low)) / 2, NULL) AS median"
            ),
            *(
                F.min(name).alias(name)
                for name in ("low", "high", "n_below", "n_inside")
            ),
        )
    )
