"""A group-means regression model, fitted in one scan and applied with joins.

A *feature group* is a set of grouping keys, such as route or fare bucket. Training computes the
target's mean and variance for each group those keys define. A prediction is a weighted average of
the row's group means, favouring low-variance groups. Null or unseen keys are skipped, and the
global mean is always included, so every row gets a prediction.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.frames import can_broadcast, join_lookup_table
from cabcarbon.session import checkpoint

# SQL expressions that form a grouping key. The ``clue`` column holds a feature group's index.
FeatureGroup = tuple[str, ...]

# Prior weight, in rows, for shrinking group variance towards the feature group's pooled variance.
_PRIOR_ROWS = 10
# Duplicate rows make a group's variance artificially low, so apply a floor.
_MIN_POOLED_VARIANCE_RATIO = 0.5
_MIN_VARIANCE = 1e-4

# Meter resolution is 0.01 miles. A much smaller value would dominate the mean log distance.
MIN_MILES = 0.01
LOG_MILES = f"ln(if(trip_distance < {MIN_MILES}, {MIN_MILES}, trip_distance))"

# Unordered pair of pickup and dropoff zones.
ZONE_PAIR: FeatureGroup = (
    "if(pulocationid < dolocationid, pulocationid, dolocationid)",
    "if(pulocationid < dolocationid, dolocationid, pulocationid)",
)


def log_bucket_sql(expression: str, resolution: int) -> str:
    """Return SQL for a positive value's log bucket, of relative width about ``1 / resolution``."""
    return f"rint({resolution} * ln({expression}))"


def _group_key_sql(index: int, features: FeatureGroup) -> str:
    any_null = " OR ".join(f"({feature}) IS NULL" for feature in features)
    return f"if({any_null}, NULL, xxhash64({index}, {', '.join(features)}))"


@dataclass(frozen=True)
class GroupMeansModel:
    """A fitted model with per-group and global ``mean`` and ``precision`` (inverse variance)."""

    clues: Sequence[FeatureGroup]
    groups: DataFrame
    n_groups_by_clue: Mapping[int, int]
    mean: float | None
    precision: float

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction ``output_col`` and its standard deviation ``<output_col>_spread``.

        The prediction is null only if the model had no training rows.
        """
        # Feature groups overlap, so square the precision to stop noisy ones from dominating.
        global_weight = self.precision**2
        scored = df.withColumns(
            {
                "_precisions": F.lit(self.precision),
                "_weights": F.lit(global_weight),
                "_votes": F.lit(self.mean).cast("double") * global_weight,
            }
        )
        for index, features in enumerate(self.clues):
            keyed = scored.selectExpr(
                "*", f"{_group_key_sql(index, features)} AS group_key"
            )
            scored = join_lookup_table(
                keyed, *self._groups_for(index), ["group_key"], "left"
            ).selectExpr(
                *df.columns,
                "_precisions + coalesce(precision, 0) AS _precisions",
                "_weights + coalesce(precision * precision, 0) AS _weights",
                "_votes + coalesce(precision * precision * mean, 0) AS _votes",
            )
        return scored.selectExpr(
            *df.columns,
            f"_votes / _weights AS {output_col}",
            f"sqrt(_precisions / _weights) AS {output_col}_spread",
        )

    def _groups_for(self, index: int) -> tuple[DataFrame, int]:
        """Return a feature group's lookup table and size. Reuse the full table if broadcastable."""
        total_groups = sum(self.n_groups_by_clue.values())
        if can_broadcast(total_groups):
            return self.groups, total_groups
        return self.groups.where(f"clue = {index}"), self.n_groups_by_clue[index]


def fit_group_means(
    df: DataFrame,
    target: str,
    feature_groups: Sequence[FeatureGroup],
    min_rows: int = 1,
) -> GroupMeansModel:
    """Fit a model of the SQL expression ``target`` on the rows where it is finite.

    Groups with fewer than ``min_rows`` rows are dropped.
    """
    keys = ", ".join(
        f"{i}, {_group_key_sql(i, exprs)}" for i, exprs in enumerate(feature_groups)
    )
    stats = checkpoint(
        df.selectExpr("*", f"{target} AS target")
        .withColumn(
            "target", F.expr("if(abs(target) < double('infinity'), target, NULL)")
        )
        .selectExpr(
            "target", f"stack({len(feature_groups)}, {keys}) AS (clue, group_key)"
        )
        .groupBy("clue", "group_key")
        .agg(
            F.expr("count(target) AS n"),
            F.expr("sum(target) AS total"),
            F.expr("sum(target * target) AS squares"),
        )
        .where("n > 0")
    )
    # Including null keys, each feature group covers all rows, so any one gives the global moments.
    agg_exprs = ("count(*)", "sum(total) / sum(n)", "sum(squares) / sum(n)")
    moments = sorted(stats.groupBy("clue").agg(*map(F.expr, agg_exprs)).collect())
    mean, mean_square = moments[0][2:] if moments else (None, None)
    groups = _with_precision(stats.where("group_key IS NOT NULL"), len(feature_groups))
    groups = groups.where(f"n >= {min_rows}").select(
        "clue", "group_key", "mean", "precision"
    )
    precision = 1 / max(mean_square - mean**2 if moments else 0, _MIN_VARIANCE)
    return GroupMeansModel(
        feature_groups, groups, dict(row[:2] for row in moments), mean, precision
    )


def _with_precision(stats: DataFrame, n_feature_groups: int) -> DataFrame:
    """Add each group's ``mean`` and ``precision`` (inverse predictive variance)."""
    groups = stats.selectExpr(
        "*", "total / n AS mean", "squares - total * total / n AS scatter"
    )
    variance_df = groups.groupBy("clue").agg(
        F.expr("(sum(scatter) + 1) / (sum(n - 1) + 1)")
    )
    variances = dict(variance_df.collect())
    pooled = f"array({', '.join(f'{variances.get(i, 1.0)!r}D' for i in range(n_feature_groups))})[clue]"
    smoothed = (
        f"(scatter + {_PRIOR_ROWS} * {pooled}) / (n - 1 + {_PRIOR_ROWS}) * (1 + 1 / n)"
    )
    variance = f"greatest({smoothed}, {_MIN_POOLED_VARIANCE_RATIO} * {pooled}, {_MIN_VARIANCE})"
    return groups.selectExpr("*", f"1 / {variance} AS precision")
