"""Deterministic document sampling: held-out folds and size-limited training samples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_STRATA = 10_000


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)


def draw() -> Column:
    """Return a pseudorandom value in [0, 1) that depends only on ``doc_id``."""
    return F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)


def bounded_sample(
    docs: DataFrame, max_rows: int, evenly_by: str | None = None
) -> DataFrame:
    """Sample up to ``max_rows`` rows with distinct ``doc_id``, independent of partitioning.

    If ``evenly_by`` is set, stratify by that column: each stratum contributes about the same
    number of rows, or all of its rows if it has fewer. Rows with a null id are dropped. Only ids
    are ranked, and only about ``2 * max_rows`` of them.
    """
    stratum = F.hash(evenly_by) if evenly_by else F.lit(0)
    hashed_df = docs.where(F.col("doc_id").isNotNull()).select(
        F.struct("*").alias("row"), stratum.alias("stratum"), draw().alias("draw")
    )
    stratum_sizes = (
        hashed_df.groupBy("stratum")
        .agg(F.approx_count_distinct("draw"))
        .take(_MAX_STRATA + 1)
    )
    if len(stratum_sizes) > _MAX_STRATA:
        raise ValueError(f"{evenly_by} has more than {_MAX_STRATA} values")
    if not stratum_sizes:
        return docs.limit(0)
    # Scale by stratum size so that every stratum has about one row per unit of priority.
    stratum_size = F.create_map(
        *(F.lit(value) for pair in stratum_sizes for value in pair)
    )[F.col("stratum")]
    ranked_df = hashed_df.select(
        "row", (F.col("draw") * stratum_size).alias("priority")
    )
    candidates_df = ranked_df.select("priority").where(
        F.col("priority") < 2 * max_rows + 20
    )
    top_k_df = candidates_df.distinct().orderBy("priority").limit(max_rows)
    (cutoff,) = top_k_df.agg(F.max("priority")).first()
    sampled_df = ranked_df.where(F.col("priority") <= F.lit(cutoff).cast("double"))
    return sampled_df.groupBy("priority").agg(F.max("row").alias("row")).select("row.*")
