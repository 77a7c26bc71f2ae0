"""Distributed connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.llm.crowds import SkewedKeys
from cabcarbon.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``doc_id`` to its ``component_id``, the smallest ID in its component.

    ``edges`` has the columns ``high`` and ``low``, with ``high > low``. In each iteration every
    vertex takes its smallest neighbour as parent, and every edge is rewired to the parents of its
    endpoints. This merges trees and halves their depth, until all edges point directly to a root.
    Neighbours are only ever aggregated, so there is no limit on vertex degree.
    """
    while True:
        parents = checkpoint(edges.groupBy("high").agg(F.min("low").alias("parent")))
        low_parents = parents.select(
            F.col("high").alias("low"), F.col("parent").alias("beyond")
        )
        skewed_keys = SkewedKeys(edges.groupBy("low").count())
        joined = skewed_keys.join(edges, low_parents, "low", "left").join(
            parents, "high"
        )
        nodes = [
            F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
                F.col("parent")
            ),
            F.coalesce("beyond", "low"),
        ]
        changed = F.col("beyond").isNotNull() | (F.col("low") != F.col("parent"))
        rewired = joined.select(
            F.greatest(*nodes).alias("high"),
            F.least(*nodes).alias("low"),
            changed.alias("moved"),
        )
        deduped = checkpoint(
            rewired.groupBy("high", "low").agg(F.max("moved").alias("moved"))
        )
        edges = deduped.where(F.col("high") > F.col("low"))
        if edges.where("moved").count() == 0:
            return edges.select(
                F.col("high").alias("doc_id"), F.col("low").alias("component_id")
            )
        edges = edges.drop("moved")
