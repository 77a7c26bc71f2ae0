"""PageRank over zones, with routes as edges weighted by trip count.

A random walk follows an outgoing trip with probability ``damping``. Otherwise, or at a zone with no
outgoing trips, it teleports to a random zone. A zone's score is proportional to its expected
*visits* when one walk starts from every zone and ends at its first teleport.

Visits are computed by block Jacobi iteration. Trips are counted per route, and zones are hash
partitioned into blocks with a bounded number of routes. Each iteration solves every block within a
task, then propagates visits across blocks with a join. Small graphs need one block and iteration.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.operators.zones import filter_known_routes
from cabcarbon.schema import ROUTE_COLUMNS
from cabcarbon.session import checkpoint, checkpoint_and_count

ROUTES_PER_BLOCK = 250_000


def zone_flow_rank(
    trips: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    routes_per_block: int = ROUTES_PER_BLOCK,
) -> DataFrame:
    """Return each zone's pickups, drop-offs and ``score``, with total error below ``tolerance``."""
    route_counts = (
        filter_known_routes(trips)
        .groupBy(*ROUTE_COLUMNS)
        .agg(F.expr("count(*) AS n_trips"))
    )
    routes, n_routes = checkpoint_and_count(route_counts)
    n_blocks = n_routes // routes_per_block + 1
    routes = routes.selectExpr(
        "*",
        f"pmod(hash(pulocationid), {n_blocks}) AS block",
        f"pmod(hash(dolocationid), {n_blocks}) AS to_block",
    )
    zones = _build_zone_blocks(routes)
    zones_with_inflow = zones.selectExpr("*", "0D AS inflow")
    prev_cross_flow = 0.0
    while True:
        zone_visits = checkpoint(
            _solve_block_visits(zones_with_inflow, routes, damping)
        )
        total_visits, cross_flow = zone_visits.selectExpr(
            "coalesce(sum(visits), 1)", "coalesce(sum(visits_per_trip * n_crossing), 0)"
        ).first()
        if cross_flow - prev_cross_flow <= tolerance * (1 - damping) * total_visits / 2:
            score = (F.col("visits") / total_visits).alias("score")
            return zone_visits.select("locationid", "n_pickups", "n_dropoffs", score)
        zones_with_inflow = zones.join(
            _compute_cross_block_inflows(zone_visits, routes), "locationid", "left"
        ).fillna(0)
        prev_cross_flow = cross_flow


def _build_zone_blocks(routes: DataFrame) -> DataFrame:
    """Return each zone's block and trip counts. ``n_crossing`` counts trips to other blocks."""
    return (
        routes.selectExpr(
            "stack(2, pulocationid, block, n_trips, 0L, if(block = to_block, 0L, n_trips),"
            " dolocationid, to_block, 0L, n_trips, 0L)"
            " AS (locationid, block, n_pickups, n_dropoffs, n_crossing)"
        )
        .groupBy("locationid", "block")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_pickups", "n_dropoffs", "n_crossing")
            )
        )
    )


def _solve_block_visits(
    zones: DataFrame, routes: DataFrame, damping: float
) -> DataFrame:
    """Add ``visits``, computed from each zone's ``inflow`` and the routes within its block."""
    n_iterations = math.ceil(math.log(np.finfo(float).eps, damping))

    # Nested so that it is pickled by value, since executors may not have this package installed.
    def solve_block(block: pd.DataFrame, edges: pd.DataFrame) -> pd.DataFrame:
        zone_ids = pd.Index(block["locationid"])
        source, target = (
            zone_ids.get_indexer(edges[column]) for column in ROUTE_COLUMNS
        )
        trip_prob = damping / block["n_pickups"].clip(lower=1).to_numpy()
        transition_prob = trip_prob[source] * edges["n_trips"].to_numpy()
        visits = base_visits = 1 + block["inflow"].to_numpy()
        for _ in range(n_iterations):
            visits = base_visits + np.bincount(
                target, transition_prob * visits[source], len(zone_ids)
            )
        return block.assign(visits=visits, visits_per_trip=visits * trip_prob)

    schema = zones.selectExpr(
        "*", "inflow AS visits", "inflow AS visits_per_trip"
    ).schema
    intra_block_routes = routes.where("block = to_block").groupBy("block")
    return (
        zones.groupBy("block")
        .cogroup(intra_block_routes)
        .applyInPandas(solve_block, schema)
    )


def _compute_cross_block_inflows(
    zone_visits: DataFrame, routes: DataFrame
) -> DataFrame:
    """Sum the visits that each zone receives from other blocks."""
    return (
        routes.where("block != to_block")
        .join(
            zone_visits.selectExpr("locationid AS pulocationid", "visits_per_trip"),
            "pulocationid",
        )
        .groupBy(F.expr("dolocationid AS locationid"))
        .agg(F.expr("sum(n_trips * visits_per_trip) AS inflow"))
    )
