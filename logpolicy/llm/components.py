"""Connected components of a link table, without gathering it anywhere.

Alternates two steps until nothing changes: every node hands its larger
neighbours, then its smaller ones, to the smallest node it knows. The links turn
into stars around each component's smallest node after a few rounds, about the
logarithm of the longest path. Merge joins keep the links off the driver as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpolicy.llm.documents import written


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return (both.where("other > node").join(least.hint("merge"), "node").select(F.col("other").alias("a"), F.col("least").alias("b"))
            .where("a != b").distinct())


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
    return moved.union(least.select("a", "least")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the links ``(a, b)``, its component's smallest node being the root.

    Links with a null end or from a node to itself are left out.
    """
    ordered = links.where("a is not null and b is not null and a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current, seen = written(ordered.distinct(), "components"), None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen:
            break
        seen = state
        current = written(_small_star(_large_star(current)), "components")
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(current.select("b", "b").distinct())
