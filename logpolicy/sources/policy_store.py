"""A policy on storage: its table (scores or weights) and its settings, side by side."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession


class PolicyStore:
    """Save a policy table with its settings under ``path`` and load it back.

    Settings travel as a one-row JSON table, so the store works on any file
    system Spark can write to.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def save(self, table: DataFrame, settings: dict, partition_by: str | None = None) -> None:
        """Write the table and its settings.

        With ``partition_by`` each value (e.g. each feature limit) gets its
        own folder, and saving some values never overwrites the others.
        """
        spark = table.sparkSession
        if partition_by:
            (table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(partition_by).parquet(f"{self.path}/table"))
        else:
            table.write.mode("overwrite").parquet(f"{self.path}/table")
        spark.createDataFrame([(json.dumps(settings, sort_keys=True),)], "settings string") \
            .coalesce(1).write.mode("overwrite").text(f"{self.path}/settings")

    def load(self, spark: SparkSession) -> tuple[DataFrame, dict]:
        settings = json.loads(spark.read.text(f"{self.path}/settings").first()[0])
        return spark.read.parquet(f"{self.path}/table"), settings


def policy_store(path: str) -> PolicyStore:
    return PolicyStore(path)
