"""Jobs over exported ADF text: clean-up, records, parsing, validation and a learner-free check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpolicy.functions.adf_text import relabel_costs, strip_markers
from logpolicy.operators.export import clean_lines, example_records, parse_records, validate_records
from logpolicy.session import job_dir
from logpolicy.sources.tables import read_table


def strip_raw_markers(spark: SparkSession, root: str) -> DataFrame:
    """Export lines with every ``$`` and NUL removed."""
    return read_table(spark, root, "adf_export").withColumn("value", strip_markers(F.col("value")))


def relabel_label_costs(spark: SparkSession, root: str) -> DataFrame:
    """Export lines with leading label outcomes rewritten as costs."""
    return read_table(spark, root, "adf_export").withColumn("value", relabel_costs(F.col("value")))


def write_clean_text(lines: DataFrame, path: str) -> None:
    """One cleaned text file per source file, lines in ``line_no`` order (a folder per source)."""
    (lines.repartition("source_file").sortWithinPartitions("source_file", "line_no")
     .select("source_file", "value").write.mode("overwrite").partitionBy("source_file").text(path))


def clean_exported_examples(spark: SparkSession, root: str) -> DataFrame:
    """The clean-up chain: strip marks, then relabel; the cleaned text is also written per source file."""
    lines = clean_lines(read_table(spark, root, "adf_export"))
    write_clean_text(lines, f"{job_dir(spark, 'clean_exported_examples')}/text")
    return lines


def _records(spark: SparkSession, root: str) -> DataFrame:
    return example_records(clean_lines(read_table(spark, root, "adf_export")))


def exported_example_records(spark: SparkSession, root: str) -> DataFrame:
    """Multi-line example records of the cleaned export."""
    return _records(spark, root)


def parse_exported_examples(spark: SparkSession, root: str) -> DataFrame:
    """Exported examples as candidate rows."""
    return parse_records(_records(spark, root))


def validate_exported_examples(spark: SparkSession, root: str) -> DataFrame:
    """Shape checks of every record; valid and invalid records are written to separate folders."""
    checks = validate_records(_records(spark, root))
    out = job_dir(spark, "validate_exported_examples")
    checks.write.mode("overwrite").partitionBy("valid").parquet(f"{out}/records")
    # A partition column is read back as text, and the records' text stays in the folders.
    back = spark.read.parquet(f"{out}/records").withColumn("valid", F.col("valid").cast("boolean"))
    return back.select("source_file", "first_line", "decision_id", "action_lines", "labels", "other_lines", "valid")


def export_action_costs(spark: SparkSession, root: str) -> DataFrame:
    """Mean relabelled cost and probability per segment token and logged action of exported examples."""
    rows = parse_records(_records(spark, root)).filter((F.col("action_chosen") == 1) & F.col("cost").isNotNull())
    seg = F.get(F.filter("s", lambda f: F.startswith(f["name"], F.lit("segment_"))), 0)["name"]
    return (rows.select(seg.alias("segment_token"), (F.col("action_index") + 1).cast("string").alias("action"), "cost", "prob")
            .groupBy("segment_token", "action")
            .agg(F.count(F.lit(1)).alias("examples"), F.avg("cost").alias("mean_cost"), F.avg("prob").alias("mean_prob")))


_STRIP = "regexp_replace(value, '[$\\x00]', '', 'g')"
_LABEL = "^([^ :|\\x00]+):([^ :|\\x00]+):([^ :|\\x00]+) "


def _relabel(x: str) -> str:
    return f"""CASE WHEN regexp_matches({x}, '{_LABEL}') THEN
  regexp_extract({x}, '{_LABEL}', 1) || ':' ||
  CASE regexp_extract({x}, '{_LABEL}', 2) WHEN '1' THEN '-1' WHEN '0' THEN '1' ELSE regexp_extract({x}, '{_LABEL}', 2) END
  || ':' || regexp_extract({x}, '{_LABEL}', 3) || ' ' || substr({x}, length(regexp_extract({x}, '{_LABEL}', 0)) + 1)
ELSE {x} END"""


STRIP_RAW_MARKERS_SQL = f"SELECT source_file, line_no, {_STRIP} AS value FROM adf_export"
RELABEL_LABEL_COSTS_SQL = f"SELECT source_file, line_no, {_relabel('value')} AS value FROM adf_export"
CLEAN_EXPORTED_EXAMPLES_SQL = (f"SELECT source_file, line_no, {_relabel('v')} AS value FROM "
                               f"(SELECT source_file, line_no, {_STRIP} AS v FROM adf_export)")
EXPORTED_EXAMPLE_RECORDS_SQL = f"""WITH c AS ({CLEAN_EXPORTED_EXAMPLES_SQL}),
l AS (SELECT source_file, line_no, regexp_replace(value, '\\r$', '') AS value FROM c),
k AS (SELECT *, coalesce(max(CASE WHEN value = '' THEN line_no END) OVER (PARTITION BY source_file ORDER BY line_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS rec FROM l)
SELECT source_file, min(line_no) AS first_line, CAST(count(*) AS INTEGER) AS n_lines,
       string_agg(value, chr(10) ORDER BY line_no) AS text
FROM k WHERE value <> '' GROUP BY source_file, rec"""
