"""Shared inputs of the jobs: the current and cleaned logs, and SQL fragments.

The SQL fragments state the same inputs for DuckDB over views named like the
raw tables; the reference queries of the job modules are built from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpolicy.operators.prepare import clean_log, current_rows, labelled_current
from logpolicy.session import job_dir
from logpolicy.sources.tables import read_table
from logpolicy.spec import DEFAULT_SPEC


def training_current(spark: SparkSession, root: str) -> DataFrame:
    return current_rows(read_table(spark, root, "decision_log"), DEFAULT_SPEC)


def training_clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_log(training_current(spark, root), DEFAULT_SPEC)


def holdout_joined(spark: SparkSession, root: str) -> DataFrame:
    return labelled_current(read_table(spark, root, "holdout_log"), read_table(spark, root, "holdout_outcomes"), DEFAULT_SPEC)


def holdout_clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_log(holdout_joined(spark, root), DEFAULT_SPEC)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet (overwrite) and return the written table, cutting lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def written(spark: SparkSession, job: str, df: DataFrame) -> DataFrame:
    return write_table(df, f"{job_dir(spark, job)}/table")


def in_set(col: str = "action") -> F.Column:
    return F.col(col).isin(list(DEFAULT_SPEC.actions))


# --- SQL fragments (DuckDB) -------------------------------------------------

DECIMAL_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
WHOLE_RE = r"[+-]?[0-9]+"


def sql_trim(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def sql_decimal(x: str) -> str:
    return f"CASE WHEN regexp_full_match({sql_trim(x)}, '{DECIMAL_RE}') THEN TRY_CAST({sql_trim(x)} AS DOUBLE) END"


def sql_whole(x: str) -> str:
    return f"CASE WHEN regexp_full_match({sql_trim(x)}, '{WHOLE_RE}') THEN TRY_CAST({sql_trim(x)} AS INTEGER) END"


def sql_current(table: str, name: str, order: str = "ingested_at") -> str:
    return (f"{name} AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER "
            f"(PARTITION BY decision_id ORDER BY {order} DESC) AS _rn FROM {table}) WHERE _rn = 1)")


def sql_clean(source: str, name: str) -> str:
    return f"""{name} AS (
  SELECT decision_id, coalesce(outcome, '0') AS outcome, coalesce(action, 'unknown') AS action, segment,
         CASE WHEN balance IS NULL THEN CASE segment WHEN 'male' THEN 24.0 ELSE 23.0 END
              ELSE {sql_decimal('balance')} END AS balance,
         CASE WHEN size_a IS NULL THEN 0 ELSE {sql_whole('size_a')} END AS size_a,
         CASE WHEN size_b IS NULL THEN 0 ELSE {sql_whole('size_b')} END AS size_b,
         coalesce(ticket, 'unknown') AS ticket, {sql_decimal('price')} AS price,
         coalesce(slot, 'unknown') AS slot, coalesce(channel, 'unknown') AS channel, logged_at
  FROM {source} WHERE segment IN ('male', 'female'))"""


TRAIN_CTES = sql_current("decision_log", "cur") + ",\n" + sql_clean("cur", "clean")
HOLDOUT_CTES = (sql_current("holdout_log", "hcur") + ",\n" + sql_current("holdout_outcomes", "hout", "recorded_at")
                + ",\nhjoin AS (SELECT hcur.*, hout.outcome FROM hcur JOIN hout USING (decision_id)),\n"
                + sql_clean("hjoin", "hclean"))
LOGGED_CTES = (TRAIN_CTES + ",\n" + HOLDOUT_CTES + """,
logged AS (
  SELECT 'train' AS split, decision_id, CAST(action AS INTEGER) - 1 AS action_index,
         CASE WHEN outcome = '0' THEN 1 ELSE -1 END AS cost, segment, logged_at
  FROM clean WHERE action IN ('1', '2', '3')
  UNION ALL
  SELECT 'test', decision_id, CAST(action AS INTEGER) - 1, CASE WHEN outcome = '0' THEN 1 ELSE -1 END, segment, logged_at
  FROM hclean WHERE action IN ('1', '2', '3'))""")
