"""Empirical logging propensities and their attachment to decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpolicy.spec import DEFAULT_SPEC, LogSpec


def empirical_propensity(log: DataFrame, keys: list[str] | None = None, spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """``prob = count / total_N`` per key combination, marginal over everything else.

    The total is a scalar subquery over the grouped counts, so it stays in the
    plan: no driver round trip, no cross join and no single-partition window.
    """
    keys = keys or [spec.action_col]
    counts = log.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))
    total = counts.agg(F.sum("count")).scalar()
    return counts.withColumn("total_N", total).withColumn("prob", F.col("count") / F.col("total_N"))


def in_set_propensity(log: DataFrame, spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """Propensities of the actions of the action set only: at most K rows, safe to broadcast."""
    return empirical_propensity(log, [spec.action_col], spec).filter(F.col(spec.action_col).isin(list(spec.actions)))


def attach_propensity(log: DataFrame, probs: DataFrame, keys: list[str] | None = None, spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """Add the logged action's probability.

    ``probs`` must have one row per key; a log of K actions gives K rows, which
    Spark broadcasts under its size threshold; a larger table is shuffled.
    """
    keys = keys or [spec.action_col]
    return log.join(probs.select(*keys, "prob"), keys, "left")
