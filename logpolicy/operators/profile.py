"""Profiles of a log: outcome and level counts, per-action statistics, denominators.

Every count is a grouped aggregation with a map-side partial combine, so a
hot level (one booking reference may carry a large share of rows) is counted
in each task before one small row per level and task is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpolicy.functions.tokens import categorical_name
from logpolicy.spec import DEFAULT_SPEC, LogSpec


def group_counts(df: DataFrame, keys: list[str], name: str = "decisions") -> DataFrame:
    """Rows per distinct combination of ``keys``; a null key is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def outcome_counts(log: DataFrame, spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows per raw outcome text."""
    return group_counts(log, [spec.outcome_col])


def action_outcome_counts(log: DataFrame, spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows per action and outcome, ordered by both."""
    return group_counts(log, [spec.action_col, spec.outcome_col]).orderBy(spec.action_col, spec.outcome_col)


def level_counts(log: DataFrame, feature: str, by_outcome: bool = False, spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows per action and level of ``feature`` (and outcome), exposing high-cardinality features."""
    keys = [spec.action_col, feature] + ([spec.outcome_col] if by_outcome else [])
    return group_counts(log, keys)


def action_stats(log: DataFrame, col: str = "price", spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows, mean, min and max of ``col`` per action, nulls ignored."""
    return log.groupBy(spec.action_col).agg(
        F.count(F.lit(1)).alias("decisions"),
        F.avg(col).alias(f"{col}_avg"),
        F.min(col).alias(f"{col}_min"),
        F.max(col).alias(f"{col}_max"),
    )


def feature_levels(train: DataFrame, test: DataFrame, spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per feature: how many levels it has in ``train``, how concentrated they are, and how many ``test`` rows they cover.

    A categorical level is its learner token, a number's level its value; null is no level. All features are counted
    in one aggregation of both logs by feature and level, so a level is never gathered. Every feature has a row, also
    for empty logs.
    """
    names = list(spec.shared + spec.action_features)
    # Adding zero turns -0.0 into 0.0.
    level = {c: categorical_name(c, F.col(c)) if c in spec.shared_categorical + spec.action_categorical
             else (F.col(c).cast("double") + 0.0).cast("string") for c in names}
    pairs = F.filter(F.array(*[F.struct(F.lit(c).alias("feature"), level[c].alias("level")) for c in names]), lambda x: x["level"].isNotNull())
    rows = [log.select(F.inline(pairs), F.lit(t).alias("train")) for log, t in ((train, 1), (test, 0))]
    counts = rows[0].unionAll(rows[1]).groupBy("feature", "level").agg(F.sum("train").alias("train"), F.sum(1 - F.col("train")).alias("test"))
    seen = F.col("train") > 0
    profile = counts.groupBy("feature").agg(
        F.sum("train").alias("train_filled"), F.count(F.when(seen, 1)).alias("levels"), F.count(F.when(F.col("train") == 1, 1)).alias("single_levels"),
        F.max("train").alias("top_decisions"), F.sum("test").alias("test_filled"), F.sum(F.when(~seen, F.col("test"))).alias("unseen_decisions"))
    return train.sparkSession.createDataFrame([(c,) for c in names], "feature string").join(profile, "feature", "left").fillna(0)


def decision_count(log: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The number of rows, per ``by`` groups; stays lazy."""
    return log.groupBy(*by).agg(F.count(F.lit(1)).alias("decisions"))


def preview(df: DataFrame, cols: list[str], n: int, order_by: list[str]) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order: a top-k, not a full sort."""
    return df.orderBy(*order_by).limit(n).select(*cols)
