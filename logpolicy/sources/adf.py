"""ADF text folders: write examples and read them back as records or candidate rows.

Each example is written as one text record ending in a newline, so the
writer's own line end adds the blank separator.  Reading splits on the blank
line (``lineSep="\\n\\n"``), which keeps every record whole across input
splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpolicy.operators.export import SHARED_PATTERN, parse_records


def write_adf(examples: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with the examples' ``value`` text, in the frame's order.

    ``single_file`` funnels everything through one task; use it only for
    small outputs that a single-file tool must read.
    """
    out = examples.select("value")
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").text(path)


def read_adf_records(spark: SparkSession, path: str) -> DataFrame:
    """Examples of a written folder: ``decision_id, value`` (value ends in a newline)."""
    raw = spark.read.option("lineSep", "\n\n").text(path).filter(F.col("value") != "")
    value = F.concat(F.regexp_replace(F.col("value"), r"^\n+", ""), F.lit("\n"))
    return raw.select(F.regexp_extract(value, SHARED_PATTERN, 1).try_cast("bigint").alias("decision_id"),
                      value.alias("value"))


def read_adf(spark: SparkSession, path: str) -> DataFrame:
    """Load a written ADF folder into the candidate table."""
    recs = read_adf_records(spark, path).select(
        F.input_file_name().alias("source_file"), F.col("decision_id").alias("first_line"),
        F.regexp_replace("value", r"\n\z", "").alias("text"))
    return parse_records(recs)
