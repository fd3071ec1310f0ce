"""Prediction files: one folder per run key, ``n=<limit>/pred_type=<set>``.

Lines are ``<position> <decision id>``.  Partition discovery turns the
folders back into ``n`` and ``pred_type`` columns, and a filter on them prunes
whole folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Run folders that a task writes to at the same time; with more runs it sorts its lines by run.
_OPEN_RUNS = 64


def write_prediction_lines(lines: DataFrame, root: str) -> None:
    """Write raw ``value`` lines of ``n, pred_type, value`` into run folders.

    Only the runs present in ``lines`` are replaced (dynamic partition overwrite).
    Every task writes its own lines as they come, to a file for each run, so lines are neither shuffled nor sorted.
    """
    conf, setting = lines.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting)
    conf.set(setting, max(int(before), _OPEN_RUNS))
    try:
        (lines.select("n", "pred_type", "value").write
         .option("partitionOverwriteMode", "dynamic").mode("overwrite")
         .partitionBy("n", "pred_type").text(root))
    finally:
        conf.set(setting, before)


def write_predictions(preds: DataFrame, root: str) -> None:
    """Write ``n, pred_type, decision_id, action_index`` as ``<position> <id>`` lines, filed by run key."""
    lines = preds.select("n", "pred_type", F.concat_ws(" ", F.col("action_index").cast("string"),
                                                        F.col("decision_id").cast("string")).alias("value"))
    write_prediction_lines(lines, root)


def read_predictions(spark: SparkSession, root: str, n: int | None = None) -> DataFrame:
    """Lines of all runs under ``root`` (or of limit ``n``) with their run key as columns."""
    df = (spark.read.option("basePath", root).text(root)
          .withColumn("n", F.col("n").cast("int")).withColumn("pred_type", F.col("pred_type").cast("string")))
    return df.filter(F.col("n") == n) if n is not None else df
