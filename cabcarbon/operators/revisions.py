"""Revision tracking for reissued monthly files, each identified by source month and revision."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.frames import broadcast_if_small
from cabcarbon.functions.clock import in_months
from cabcarbon.schema import TRIP_COLUMNS
from cabcarbon.session import checkpoint

FIRST_REVISION = 0


def with_initial_revision(df: DataFrame) -> DataFrame:
    """Add a ``revision`` column that marks rows as the original version of their files."""
    return df.withColumn("revision", F.lit(FIRST_REVISION))


def get_latest_revisions(df: DataFrame) -> dict[date, int]:
    """Return the latest revision of each source month. Collects at most one row per month."""
    return dict(df.groupBy("source_month").agg(F.max("revision")).collect())


def get_pending_revisions(stored: DataFrame, reissues: DataFrame) -> dict[date, int]:
    """Return each month's latest reissued revision, unless ``stored`` has it or a later one."""
    incoming = get_latest_revisions(reissues)
    existing = get_latest_revisions(stored.where(in_months("source_month", incoming)))
    return {
        m: rev for m, rev in incoming.items() if m not in existing or rev > existing[m]
    }


def matches_revisions(revisions: Mapping[date, int]) -> Column:
    """Build a predicate that matches rows with one of the given month and revision pairs."""
    if not revisions:
        return F.lit(False)
    entries = ", ".join(
        f"DATE '{month}', {revision}" for month, revision in revisions.items()
    )
    return in_months("source_month", revisions) & F.expr(
        f"revision = map({entries})[source_month]"
    )


def reissue_diff(originals: DataFrame, reissues: DataFrame) -> DataFrame:
    """Count the unchanged, added and removed rows in each reissue versus the previous revision.

    Both inputs are standardized rows with ``source_month`` and ``revision``. Trips have no primary
    key, so files are compared as multisets: distinct rows are counted on both sides in one shuffle.
    """
    revision_window = Window.partitionBy("source_month").orderBy("revision")
    files = checkpoint(
        reissues.select("source_month", "revision")
        .distinct()
        .withColumn(
            "previous_revision",
            F.lag("revision", 1, FIRST_REVISION).over(revision_window),
        )
    )
    # Each version is used in its own diff and as the baseline for the next version's diff.
    diff_versions = files.selectExpr(
        "*", "explode(array(revision, previous_revision)) AS version"
    )
    diff_keys = ["source_month", "revision", "previous_revision"]
    return (
        originals.where(in_months("source_month", get_latest_revisions(files)))
        .unionByName(reissues)
        .withColumnRenamed("revision", "version")
        .join(
            broadcast_if_small(diff_versions, 2 * files.count()),
            ["source_month", "version"],
        )
        .groupBy(*diff_keys, *TRIP_COLUMNS)
        .agg(
            F.expr("count_if(version = revision) AS n_now"),
            F.expr("count_if(version != revision) AS n_before"),
        )
        .groupBy(*diff_keys)
        .agg(
            F.expr("sum(least(n_now, n_before)) AS n_kept"),
            F.expr("sum(greatest(n_now - n_before, 0)) AS n_added"),
            F.expr("sum(greatest(n_before - n_now, 0)) AS n_withdrawn"),
        )
    )
