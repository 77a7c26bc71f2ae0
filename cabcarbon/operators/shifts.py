"""Build chains of trips from the aggregated moves of :mod:`cabcarbon.operators.empty_miles`.

Chains never cross duty periods, so whole periods are partitioned into batches (the ``lot`` column).
One task links each batch's trips and resolves its chains without further shuffles. Skewed duty
periods that are too large for one task are processed with distributed joins.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.frames import create_small_dataframe, union_all
from cabcarbon.functions.measures import co2_kg
from cabcarbon.operators.empty_miles import (
    CELL_KEYS,
    pickup_duty_period,
    build_trip_events,
)
from cabcarbon.operators.ordering import MAX_SORTED_ROWS, with_positions
from cabcarbon.schema import ROUTE_COLUMNS
from cabcarbon.session import checkpoint, ship_package, stash

_N_SALTS = 4_096
_VALUES = ("pickup_ts", "dropoff_ts", *ROUTE_COLUMNS, "trip_distance")
# Target batch size and duty period skew threshold, in trips, as multiples of ``max_sorted_rows``.
_FULL_LOT = 2
_LARGEST_DUTY = 5


class _DutyBatches:
    """Batches consecutive duty periods by trip count. At two a day, they are safe to collect."""

    def __init__(self, trips: DataFrame, max_sorted_rows: int) -> None:
        self._spark = trips.sparkSession
        ship_package(self._spark)
        duty_counts = sorted(
            trips.groupBy(pickup_duty_period()).count().dropna().collect()
        )
        trips_per_core = (
            sum(n for _, n in duty_counts)
            // self._spark.sparkContext.defaultParallelism
        )
        batch_size = min(_FULL_LOT * max_sorted_rows, trips_per_core + 1)
        self._lots, self._crowded, n_assigned = [], [], 0
        for duty, n_trips in duty_counts:
            if n_trips > _LARGEST_DUTY * max_sorted_rows:
                self._crowded.append((duty,))
            else:
                self._lots.append((duty, n_assigned // batch_size))
                n_assigned += n_trips
        self._n_lots, self.has_crowds = n_assigned // batch_size + 1, bool(
            self._crowded
        )

    def dealt(self, rows: DataFrame) -> DataFrame:
        """Return rows of unskewed duty periods with a ``lot`` batch id, one partition per batch."""
        batch_lookup = F.broadcast(
            create_small_dataframe(self._spark, self._lots, "duty long, lot int")
        )
        unskewed_df = self._with_crowds(rows, "anti") if self.has_crowds else rows
        batched_df = unskewed_df.join(batch_lookup, "duty", "left").fillna(0, ["lot"])
        return batched_df.repartitionById(self._n_lots, "lot")

    def crowded(self, rows: DataFrame) -> DataFrame:
        """Return rows of skewed duty periods, which :meth:`dealt` excludes."""
        return self._with_crowds(rows, "semi")

    def _with_crowds(self, rows: DataFrame, how: str) -> DataFrame:
        skewed_duties = create_small_dataframe(self._spark, self._crowded, "duty long")
        return rows.join(F.broadcast(skewed_duties), "duty", how)


def assign_trip_ids(trips: DataFrame) -> DataFrame:
    """Add a ``trip_id`` to measured trips, materialized so that task retries cannot change it."""
    trip_id = F.monotonically_increasing_id().alias("trip_id")
    return stash(
        trips.select(
            trip_id, "taxi_type", *_VALUES, "co2_grams_per_mile", "trip_co2_kgs"
        )
    )


def link_trips(
    trips: DataFrame, legs: DataFrame, max_sorted_rows: int = MAX_SORTED_ROWS
) -> DataFrame:
    """Return ``previous_id``, ``empty_miles`` and ``duty`` for each ``trip_id`` with a predecessor.

    Trips are ranked within their cell, and each leg maps a range of cab positions to a range of
    fare positions.

    A trip's position is determined by its values. Ids only break ties between exact duplicates,
    which are interchangeable, so neither partitioning nor ``max_sorted_rows`` affects the shifts.
    """
    batches = _DutyBatches(trips, max_sorted_rows)
    legs = stash(legs) if batches.has_crowds else legs
    trips = trips.select("trip_id", "taxi_type", *_VALUES, pickup_duty_period())
    events = build_trip_events(
        batches.dealt(trips).withColumn("turn", _cell_sort_key()),
        "lot",
        "trip_id",
        "turn",
    )
    events_by_batch = events.select("lot", "trip_id", "turn.*", *CELL_KEYS).groupBy(
        "lot"
    )
    links = events_by_batch.cogroup(batches.dealt(legs).groupBy("lot")).applyInArrow(
        _link_trips_in_batch,
        "trip_id long, previous_id long, empty_miles double, duty long",
    )
    if batches.has_crowds:
        skewed_links = _link_trips_with_joins(
            batches.crowded(trips), batches.crowded(legs), max_sorted_rows
        )
        return links.unionByName(skewed_links)
    return links


def _cell_sort_key() -> Column:
    """Build the sort key for trips within a cell, applied before the ``trip_id`` tiebreaker."""
    salt = F.expr(f"pmod(hash(trip_id), {_N_SALTS}) AS salt")
    return F.struct(F.xxhash64(*_VALUES).alias("draw"), salt)


def _link_trips_in_batch(ends: pa.Table, legs: pa.Table) -> pa.Table:
    sorted_events = ends.sort_by(
        [(name, "ascending") for name in ("draw", "salt", "trip_id")]
    )
    ranked = sorted_events.select([*CELL_KEYS, "trip_id"]).to_pandas()
    ranked["place"] = ranked.groupby(list(CELL_KEYS), sort=False).cumcount()
    leg_sizes = legs["n"].to_numpy()
    moves = legs.flatten().take(np.arange(len(leg_sizes)).repeat(leg_sizes)).to_pandas()
    offsets = np.arange(len(moves)) - (leg_sizes.cumsum() - leg_sizes).repeat(leg_sizes)
    for side, name in (("fare", "trip_id"), ("cab", "previous_id")):
        column_map = {"slot": f"{side}.slot", "zone": f"{side}.zone", "trip_id": name}
        side_events = ranked[ranked.is_cab == (side == "cab")].rename(
            columns=column_map
        )
        join_keys = moves[["taxi_type", "duty", column_map["slot"], column_map["zone"]]]
        join_keys = join_keys.assign(place=moves[f"{side}.first"] + offsets)
        moves[name] = join_keys.merge(
            side_events.astype({name: pd.Int64Dtype()}), "left"
        )[name]
    links = moves[["trip_id", "previous_id", "empty_miles", "duty"]]
    return pa.Table.from_pandas(links, preserve_index=False).drop_null()


def _link_trips_with_joins(
    trips: DataFrame, legs: DataFrame, max_sorted_rows: int
) -> DataFrame:
    """Link trips by joining on cell and chunk, which distributes skewed cells across tasks."""
    events = build_trip_events(
        trips.withColumn("turn", _cell_sort_key()), "trip_id", "turn"
    )
    ranked = with_positions(
        events.selectExpr("*", "1L AS n_trips"),
        CELL_KEYS,
        band=F.col("turn"),
        order=["turn", "trip_id"],
        max_sorted_rows=max_sorted_rows,
    ).selectExpr(
        *CELL_KEYS, "trip_id", "n_before", f"n_before div {max_sorted_rows} AS chunk"
    )
    chunks = f"sequence(side.first div {max_sorted_rows}, (side.first + n) div {max_sorted_rows})"
    ranges = legs.selectExpr(
        "*", "stack(2, true, cab, false, fare) AS (is_cab, side)"
    ).selectExpr("* EXCEPT (cab, side)", "side.*", f"explode({chunks}) AS chunk")
    return (
        ranked.join(ranges, [*CELL_KEYS, "chunk"])
        .where("n_before >= first AND n_before < first + n")
        .groupBy("taxi_type", "duty", "fare", "empty_miles", F.expr("n_before - first"))
        .agg(
            F.expr("max(trip_id) FILTER (WHERE NOT is_cab) AS trip_id"),
            F.expr("max(trip_id) FILTER (WHERE is_cab) AS previous_id"),
        )
        .select("trip_id", "previous_id", "empty_miles", "duty")
    )


def vehicle_shifts(
    trips: DataFrame, links: DataFrame, max_sorted_rows: int = MAX_SORTED_ROWS
) -> DataFrame:
    """Return one row per chain of trips, with its start, end, trip count, miles and CO2.

    Each linked trip is resolved to the first trip of its chain by pointer jumping, which halves
    the remaining hops in every iteration.
    """
    batches = _DutyBatches(trips, max_sorted_rows)
    links = stash(links) if batches.has_crowds else links
    measures = (
        "pickup_ts",
        "dropoff_ts",
        "trip_distance",
        "co2_grams_per_mile",
        "trip_co2_kgs",
    )
    trips = trips.select("trip_id", "taxi_type", *measures, pickup_duty_period())
    schema = trips.selectExpr(
        "* EXCEPT (duty)", "0L AS first_id", "0D AS empty_miles"
    ).schema
    trips_by_batch, links_by_batch = (
        batches.dealt(df).drop("duty").groupBy("lot") for df in (trips, links)
    )
    chained = trips_by_batch.cogroup(links_by_batch).applyInArrow(
        _resolve_chains_in_batch, schema.toNullable()
    )
    if batches.has_crowds:
        chain_roots = _resolve_chains_with_joins(batches.crowded(links).drop("duty"))
        skewed_trips = (
            batches.crowded(trips).drop("duty").join(chain_roots, "trip_id", "left")
        )
        chained = chained.unionByName(skewed_trips)
    empty_co2 = co2_kg(F.col("empty_miles"), F.col("co2_grams_per_mile"))
    return (
        chained.fillna(0, ["empty_miles"])
        .groupBy("taxi_type", F.coalesce("first_id", "trip_id").alias("shift_id"))
        .agg(
            F.expr("min(pickup_ts) AS shift_start"),
            F.expr("max(coalesce(dropoff_ts, pickup_ts)) AS shift_end"),
            F.expr("count(*) AS n_trips"),
            F.expr("sum(trip_distance) AS fare_miles"),
            F.expr("sum(empty_miles) AS empty_miles"),
            F.expr("sum(trip_co2_kgs) AS fare_co2_kg"),
            F.sum(empty_co2).alias("empty_co2_kg"),
        )
        .drop("shift_id")
    )


def _resolve_chains_in_batch(trips: pa.Table, links: pa.Table) -> pa.Table:
    """Add the ``first_id`` of each trip's chain and the ``empty_miles`` driven before the trip."""
    # Sort by id so that a shift's floating-point sums are deterministic after any shuffle.
    trips = trips.sort_by("trip_id")
    ids = trips["trip_id"].combine_chunks()
    aligned_links = links.take(pc.index_in(ids, links["trip_id"].combine_chunks()))
    pointers = pc.coalesce(
        pc.index_in(aligned_links["previous_id"], ids), np.arange(len(ids))
    ).to_numpy()
    for _ in range(len(ids).bit_length()):
        pointers = pointers[pointers]
    chained = trips.drop_columns("lot").append_column("first_id", ids.take(pointers))
    return chained.append_column("empty_miles", aligned_links["empty_miles"])


def _resolve_chains_with_joins(links: DataFrame) -> DataFrame:
    """Find each linked trip's ``first_id`` by pointer jumping, joining only unresolved trips."""
    pointers = checkpoint(links.withColumnRenamed("previous_id", "first_id"))
    unresolved = pointers.withColumn("has_arrived", F.lit(False))
    resolved = []
    while not unresolved.isEmpty():
        next_hops = union_all([unresolved, *resolved]).selectExpr(
            "trip_id AS first_id", "first_id AS earlier_id", "has_arrived AS ends_there"
        )
        updated = checkpoint(
            unresolved.join(next_hops, "first_id", "left").selectExpr(
                "trip_id",
                "coalesce(earlier_id, first_id) AS first_id",
                "empty_miles",
                "coalesce(ends_there, true) AS has_arrived",
            )
        )
        resolved.append(updated.where("has_arrived"))
        unresolved = updated.where("NOT has_arrived")
    return union_all(resolved or [pointers]).drop("has_arrived")
