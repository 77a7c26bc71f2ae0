"""Near-duplicate detection using locality-sensitive hashing (LSH) and exact verification.

Documents whose sketches match on a band share a *bucket*. Buckets are never expanded into pairs.
Instead, candidates are split into size-bounded partitions (``part``). Each task compares one or two
partitions (a ``tile``) on their full shingle sets and emits only enough edges to connect the matches.

1. Deduplicate identical texts, keeping one representative of each.
2. Group each candidate under its *hub*, the most central document it shares a bucket with. Compare
   each partition of a group with the hub and one other partition. This takes linear work and
   connects almost all near duplicates.
3. Recheck *unresolved* buckets, whose members still span several components and were not all in one
   partition. Every member outside the largest component is compared with all others, so no edge is
   missed. If that would take many tasks, as with texts dominated by the same boilerplate, first
   prune the documents that provably have too many unique shingles to match.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.llm.components import connected_components
from cabcarbon.llm.crowds import SkewedKeys, with_group_aggregates
from cabcarbon.llm.sketches import SimilarityConfig
from cabcarbon.llm.tasks import map_text, sanitize_text
from cabcarbon.prefilter import KeyFilter
from cabcarbon.session import checkpoint, checkpoint_and_count, stash

_TREE_FAN_OUT = 8
_CROWDED_PARTS = 8
# Fixed overhead added to each document's shingle count, to bound the documents per partition.
_SHINGLES_PER_ROW = 400


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    part_shingles: int = 300_000,
) -> DataFrame:
    """Group documents into connected components of near duplicates.

    Only ``doc_id`` and ``text`` are read. Rows with a null text, no words or a null id never match.
    Rows that share an id are treated as one document with the union of their edges.

    Args:
        part_shingles: approximate number of shingles per partition. Does not affect the result.

    Returns:
        One row per input row, with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
        its group) and ``kept`` (whether ``doc_id`` equals ``component_id``).
    """
    texts = docs.select("doc_id", sanitize_text("text").alias("text"))
    sketch = map_text("text", similarity.sketch, SimilarityConfig.SKETCHED).alias(
        "sketch"
    )
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    sketches = stash(
        texts.select("doc_id", digest, sketch).select("doc_id", "digest", "sketch.*")
    )
    eligible = sketches.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))

    exact_duplicates = _find_exact_duplicates(eligible.select("doc_id", "digest"))
    members = _find_bucket_members(
        eligible.join(exact_duplicates, ["doc_id", "digest"], "left_anti")
    )
    candidates = checkpoint(_assign_initial_groups(members, part_shingles))
    texts = stash(KeyFilter(candidates.select("doc_id")).among(texts, F.col("doc_id")))
    find_edges = partial(_links_in_tiles, texts, similarity)

    edges = find_edges(candidates, _hub_tiles()).union(exact_duplicates.drop("digest"))
    components = connected_components(checkpoint(edges))
    unresolved = checkpoint(_find_unresolved_members(members, candidates, components))
    group_sizes = _compute_group_sizes(unresolved, part_shingles)
    if group_sizes.where(F.col("n_outside") > _CROWDED_PARTS).count():
        unresolved = checkpoint(_drop_isolated_members(unresolved, texts, similarity))
        group_sizes = _compute_group_sizes(unresolved, part_shingles)
    with_sizes = SkewedKeys(group_sizes.select("group", "n_members")).join(
        unresolved, group_sizes, "group"
    )
    extra_edges, n_extra_edges = checkpoint_and_count(
        find_edges(with_sizes, _cross_component_tiles())
    )
    if n_extra_edges:
        components = connected_components(extra_edges.union(components))

    component_id = F.coalesce("component_id", "doc_id")
    return sketches.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows whose id :func:`find_near_duplicate_groups` keeps, with all their columns."""
    duplicates = find_near_duplicate_groups(docs, similarity).where(~F.col("kept"))
    return KeyFilter(duplicates.select("doc_id")).without(docs, F.col("doc_id"))


def _has_multiple_values(column: Column | str, name: str = "several") -> Column:
    return (F.min(column) != F.max(column)).alias(name)


def _n_parts(weight: Column, part_shingles: int) -> Column:
    return F.ceil(weight / part_shingles)


def _find_exact_duplicates(digests: DataFrame) -> DataFrame:
    """Return rows that share a ``digest`` with a smaller id, with the smallest such id as ``low``."""
    min_id = F.min("doc_id").alias("low")
    duplicates = with_group_aggregates(
        digests, "digest", min_id, _has_multiple_values("doc_id"), only="several"
    )
    return checkpoint(
        duplicates.where("doc_id > low").select("doc_id", "digest", "low")
    )


def _find_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the members of all multi-document buckets, each with its bucket's ``hub``.

    The hub is the member with the largest total bucket size, typically the original among variants.
    """
    entries = sketches.select(
        "doc_id", "n_shingles", F.explode("bands").alias("bucket")
    )
    bucket_size = F.count("*").alias("size")
    candidates = checkpoint(
        with_group_aggregates(
            entries,
            "bucket",
            bucket_size,
            _has_multiple_values("doc_id"),
            only="several",
        )
        .groupBy("doc_id")
        .agg(
            (F.max("n_shingles") + _SHINGLES_PER_ROW).alias("weight"),
            F.collect_set(F.struct("bucket", "size")).alias("buckets"),
        )
    )
    centrality = F.expr(
        "reduce(buckets.size, 0L, (total, size) -> total + size) AS centrality"
    )
    members = candidates.withColumn("own", F.struct(centrality, "doc_id")).select(
        "doc_id", "weight", "own", F.explode("buckets.bucket").alias("bucket")
    )
    return checkpoint(
        with_group_aggregates(members, "bucket", F.max("own").alias("hub")).drop("own")
    )


def _assign_initial_groups(members: DataFrame, part_shingles: int) -> DataFrame:
    """Return one row per candidate, with its ``group`` (the hub id), ``part`` and ``n_parts``."""
    candidates = members.groupBy("doc_id").agg(
        F.max("hub").doc_id.alias("group"), F.max("weight").alias("weight")
    )
    n_parts = _n_parts(F.sum("weight"), part_shingles).alias("n_parts")
    return with_group_aggregates(candidates, "group", n_parts).select(
        "doc_id",
        F.col("doc_id").alias("component_id"),
        "group",
        "n_parts",
        F.pmod(F.xxhash64("doc_id"), "n_parts").alias("part"),
    )


def _hub_tiles() -> Column:
    """Return a member's tile ids. Each tile holds a partition, its parent in a tree, and the hub."""
    part, n_parts = F.col("part"), F.col("n_parts")
    children = F.sequence(part * _TREE_FAN_OUT + 1, (part + 1) * _TREE_FAN_OUT)
    member_tiles = F.array_append(
        F.filter(children, lambda child: child < n_parts), part
    )
    is_hub = F.col("doc_id") == F.col("group")
    return F.when(is_hub, F.sequence(F.lit(0), n_parts - 1)).otherwise(member_tiles)


def _find_unresolved_members(
    members: DataFrame, candidates: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the members of unresolved buckets. Buckets with the same hub form one ``group``."""
    assignments = candidates.select(
        "doc_id", F.xxhash64("group", "part").alias("first_part")
    )
    assignments = assignments.join(components, "doc_id", "left")
    labelled = members.join(assignments, "doc_id").withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )
    flags = _has_multiple_values("component_id"), _has_multiple_values(
        "first_part", "apart"
    )
    unresolved = with_group_aggregates(
        labelled, "bucket", *flags, only="several AND apart"
    )
    columns = F.col("hub.doc_id").alias("group"), "doc_id", "component_id", "weight"
    return unresolved.select(*columns).distinct()


def _drop_isolated_members(
    unresolved: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members that cannot match any other component in their group.

    This uses an upper bound on Jaccard similarity. In a cross-component pair, shingles unique to one
    component count towards the union but never the intersection. The other document contributes at
    least the group's minimum number of such shingles.
    """
    hashes = map_text("text", similarity.shingle_hashes, "array<long>")
    members = unresolved.select("doc_id", "component_id").distinct()
    documents = (
        members.join(texts, "doc_id").distinct().withColumn("row", F.xxhash64("text"))
    )
    shingle_sets = stash(
        documents.select("doc_id", "component_id", "row", hashes.alias("shingle"))
    )
    shingles = shingle_sets.withColumn("shingle", F.explode("shingle"))
    shingle_counts = (
        with_group_aggregates(
            shingles,
            "shingle",
            _has_multiple_values("component_id"),
            only="several",
            how="left",
        )
        .groupBy("doc_id", "row")
        .agg(
            F.expr("count(several) AS n_shared"),
            F.expr("count_if(several IS NULL) AS n_own"),
        )
    )
    with_counts = checkpoint(unresolved.join(shingle_counts, "doc_id"))
    return (
        with_group_aggregates(with_counts, "group", F.min("n_own").alias("fewest"))
        .where(
            f"100 * n_shared >= {similarity.min_percent} * (n_shared + n_own + fewest)"
        )
        .select("group", "doc_id", "component_id", "weight")
        .distinct()
    )


def _compute_group_sizes(unresolved: DataFrame, part_shingles: int) -> DataFrame:
    """Return each group's ``largest`` component and the partition counts inside and outside it."""
    component_weights = unresolved.groupBy("group", "component_id").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("n_members")
    )
    groups = component_weights.groupBy("group").agg(
        F.sum("n_members").alias("n_members"),
        F.max_by("component_id", "weight").alias("largest"),
        _n_parts(F.max("weight"), part_shingles).alias("n_inside"),
        _n_parts(F.sum("weight") - F.max("weight"), part_shingles).alias("n_outside"),
    )
    return checkpoint(groups.where("n_outside > 0"))


def _cross_component_tiles() -> Column:
    """Return a member's tile ids, one for each partition it must be compared with.

    Partitions outside the largest component are numbered first.
    """
    doc_hash = F.xxhash64("doc_id")
    n_parts = F.col("n_outside") + F.col("n_inside")
    part = F.when(
        F.col("component_id") == F.col("largest"),
        F.col("n_outside") + F.pmod(doc_hash, "n_inside"),
    ).otherwise(F.pmod(doc_hash, "n_outside"))
    n_tiles = F.when(part < F.col("n_outside"), n_parts).otherwise(F.col("n_outside"))
    return F.transform(
        F.sequence(F.lit(0), n_tiles - 1),
        lambda other_part: F.least(part, other_part) * n_parts
        + F.greatest(part, other_part),
    )


def _links_in_tiles(
    texts: DataFrame, similarity: SimilarityConfig, dealt: DataFrame, tiles: Column
) -> DataFrame:
    """Return edges between the ``component_id`` values of similar documents that share a tile."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        tile = (
            tile.group_by(["component_id", "text"])
            .aggregate([])
            .sort_by("component_id")
        )
        ids = tile["component_id"].to_numpy()
        adjacency = similarity.linked(tile["text"].combine_chunks()) | (
            ids == ids[:, None]
        )
        edges = np.unique(
            np.column_stack([ids, ids[_label_components(adjacency)]]), axis=0
        )
        return pa.table(
            list(edges[edges[:, 0] > edges[:, 1]].T.copy()), ["high", "low"]
        )

    tile_rows = dealt.join(texts, "doc_id").select(
        "group",
        F.explode(tiles).alias("tile"),
        F.col("component_id").cast("long"),
        "text",
    )
    return tile_rows.groupBy("group", "tile").applyInArrow(
        find_tile_edges, "high long, low long"
    )


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the smallest index in its component."""
    labels = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if labels[node] < 0 else []
        while len(frontier):
            labels[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels
