"""Graph algorithms with zones as vertices and routes as edges.

Trips are first aggregated by route. The algorithms then run iterative joins over the routes and
checkpoint each iteration, which truncates lineage and limits executor loss to one iteration's work.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.frames import broadcast_if_small
from cabcarbon.operators.series import totals
from cabcarbon.operators.zones import route_medians
from cabcarbon.schema import ROUTE_COLUMNS
from cabcarbon.session import checkpoint, checkpoint_and_count


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the shortest-path ``miles`` for each connected ``from_zone`` and ``to_zone``.

    Each iteration doubles the maximum number of hops in a path. Only paths at the current hop
    limit are extended, since any shortest path with more hops has one of them as a prefix.
    """
    paths = checkpoint(
        edges.selectExpr("from_zone", "to_zone", "miles", "true AS full_length")
    )
    n_partitions = edges.sparkSession.sparkContext.defaultParallelism
    max_hops = 1
    while True:
        n_paths, n_extendable = paths.selectExpr(
            "count(*)", "count_if(full_length)"
        ).first()
        if not n_extendable or max_hops >= n_paths:
            return paths.drop("full_length")
        # Repartition because the join fans out, which would overload a few small input partitions.
        prefixes = paths.where("full_length").repartition(n_partitions, "from_zone")
        suffixes = paths.withColumnRenamed("from_zone", "via")
        extended_paths = (
            prefixes.selectExpr("from_zone", "to_zone AS via", "miles AS head_miles")
            .join(broadcast_if_small(suffixes, n_paths), "via")
            .where("from_zone != to_zone")
            .selectExpr(
                "from_zone", "to_zone", "head_miles + miles AS miles", "full_length"
            )
        )
        min_miles_fewer_hops = "min(miles) FILTER (WHERE NOT full_length)"
        paths = checkpoint(
            extended_paths.unionByName(paths.withColumn("full_length", F.lit(False)))
            .groupBy("from_zone", "to_zone")
            .agg(
                F.expr("min(miles) AS miles"),
                F.expr(
                    f"min(miles) IS DISTINCT FROM {min_miles_fewer_hops} AS full_length"
                ),
            )
        )
        max_hops *= 2


def zone_mileage_chart(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute the shortest mileage between zones, weighting each route by its median distance."""
    inter_zone_trips = trips.where("pulocationid != dolocationid")
    edges = checkpoint(
        route_medians(inter_zone_trips, min_trips).toDF("from_zone", "to_zone", "miles")
    )
    return (
        shortest_paths(edges)
        .withColumnRenamed("miles", "shortest_miles")
        .join(
            edges.withColumnRenamed("miles", "direct_miles"),
            ["from_zone", "to_zone"],
            "left",
        )
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Assign each zone a ``label`` that identifies its weakly connected component.

    Every ``locationid`` has one ``target``, possibly itself, so each component has exactly one
    cycle. Pointer jumping doubles the hops covered in each iteration. Once they exceed the number
    of zones, the last path segment lies on the cycle and includes its smallest id.
    """
    pointers, n_zones = checkpoint_and_count(
        edges.selectExpr("*", "locationid AS smallest")
    )
    for _ in range(n_zones.bit_length() + 1):
        next_hops = pointers.selectExpr(
            "locationid AS target", "target AS beyond", "smallest AS label"
        )
        pointers = checkpoint(
            pointers.drop("label")
            .join(broadcast_if_small(next_hops, n_zones), "target")
            .selectExpr(
                "locationid",
                "beyond AS target",
                "least(smallest, label) AS smallest",
                "label",
            )
        )
    return pointers.select("locationid", "label")


def zone_catchments(trips: DataFrame) -> DataFrame:
    """Group zones into catchments by linking each to its top destination, and total their CO2."""
    routes = checkpoint(totals(trips, *ROUTE_COLUMNS))
    top_destinations = (
        routes.where("pulocationid != dolocationid")
        # A zone with only incoming trips falls back to a self-loop.
        .selectExpr(
            "stack(2, pulocationid, dolocationid, n_trips, dolocationid, dolocationid, 0L)"
            " AS (locationid, target, n_trips)"
        )
        .groupBy("locationid")
        .agg(F.expr("min_by(target, struct(-n_trips, target)) AS target"))
    )
    zone_co2 = routes.groupBy(F.expr("pulocationid AS locationid")).agg(
        F.expr("sum(total_co2_kg) AS co2_kg")
    )
    components = find_connected_components(top_destinations)
    catchments = (
        components.join(zone_co2, "locationid", "left")
        .groupBy("label")
        .agg(
            F.expr("min(locationid) AS catchment_id"),
            F.expr("count(*) AS n_zones"),
            F.expr("coalesce(sum(co2_kg), 0) AS catchment_co2_kg"),
        )
    )
    return components.join(catchments, "label").drop("label")
