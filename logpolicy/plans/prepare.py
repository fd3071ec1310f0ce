"""Preparation jobs: current and cleaned logs, field rejects, the labelled holdout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpolicy.operators.prepare import CLEAN_COLUMNS, clean_log, current_rows, field_rejects, labelled_current, union_segments
from logpolicy.plans.common import (HOLDOUT_CTES, TRAIN_CTES, holdout_clean, training_current,
                                    write_table, written)
from logpolicy.session import job_dir
from logpolicy.sources.tables import read_csv, read_table, write_csv
from logpolicy.spec import DEFAULT_SPEC


def prepare_log(spark: SparkSession, root: str, out: str) -> dict[str, DataFrame]:
    """Write the current log once, then the cleaned log and its quarantine table beside it.

    The current log is materialised first so the deduplicating shuffle runs
    once for both outputs.
    """
    current = write_table(training_current(spark, root), f"{out}/current")
    clean = write_table(clean_log(current, DEFAULT_SPEC), f"{out}/clean")
    rejects = write_table(field_rejects(current, DEFAULT_SPEC), f"{out}/rejects")
    return {"current": current, "clean": clean, "rejects": rejects}


def clean_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Typed, cleaned training decisions, written as a table."""
    return prepare_log(spark, root, job_dir(spark, "clean_decisions"))["clean"]


def import_logs(spark: SparkSession, log: str, holdout: str, outcomes: str) -> DataFrame:
    """Typed decisions from comma-separated files: those of the training log, and the held-out ones with their outcomes.

    The three paths are folders or files as ``sources.tables.read_csv`` reads them. ``split`` is ``train`` or ``test``.
    """
    train = clean_log(current_rows(read_csv(spark, log, "decision_log")))
    test = clean_log(labelled_current(read_csv(spark, holdout, "holdout_log"), read_csv(spark, outcomes, "holdout_outcomes")))
    return union_segments(*[df.select(F.lit(split).alias("split"), *CLEAN_COLUMNS) for split, df in (("train", train), ("test", test))])


def import_csv_logs(spark: SparkSession, root: str) -> DataFrame:
    """Hand the raw logs over as comma-separated files, and clean what arrives into one table of both splits."""
    out = job_dir(spark, "import_csv_logs")
    paths = []
    for name in ("decision_log", "holdout_log", "holdout_outcomes"):
        paths.append(f"{out}/{name}")
        write_csv(read_table(spark, root, name), paths[-1])
    return write_table(import_logs(spark, *paths), f"{out}/decisions")


def clean_decisions_from_csv(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned training log by way of comma-separated files."""
    path = f"{job_dir(spark, 'csv_log')}/log"
    write_csv(read_table(spark, root, "decision_log"), path)
    return written(spark, "clean_decisions_from_csv", clean_log(current_rows(read_csv(spark, path, "decision_log"))))


def decision_field_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Fields of current decisions that break their rule, quarantined beside the cleaned log."""
    return prepare_log(spark, root, job_dir(spark, "decision_field_rejects"))["rejects"]


def labelled_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Held-out decisions with their latest outcome, cleaned like the training log, written as a table."""
    return written(spark, "labelled_holdout", holdout_clean(spark, root))


CLEAN_DECISIONS_SQL = f"WITH {TRAIN_CTES}\nSELECT * FROM clean"

LABELLED_HOLDOUT_SQL = f"WITH {HOLDOUT_CTES}\nSELECT * FROM hclean"

DECISION_FIELD_REJECTS_SQL = f"""WITH {TRAIN_CTES.split(',' + chr(10))[0]}
SELECT decision_id, 'segment' AS field, segment AS raw, CASE WHEN segment IS NULL THEN 'missing' ELSE 'unlisted' END AS reason
FROM cur WHERE segment IS NULL OR segment NOT IN ('male', 'female')
UNION ALL SELECT decision_id, 'action', action, 'outside_set' FROM cur WHERE action NOT IN ('1', '2', '3')
UNION ALL SELECT decision_id, 'outcome', outcome, 'off_form' FROM cur WHERE outcome NOT IN ('0', '1')
UNION ALL SELECT decision_id, 'balance', balance, 'unparsed' FROM cur
  WHERE balance IS NOT NULL AND NOT regexp_full_match(regexp_replace(balance, '^\\s+|\\s+$', '', 'g'), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
UNION ALL SELECT decision_id, 'price', price, 'unparsed' FROM cur
  WHERE price IS NOT NULL AND NOT regexp_full_match(regexp_replace(price, '^\\s+|\\s+$', '', 'g'), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
UNION ALL SELECT decision_id, 'size_a', size_a, 'unparsed' FROM cur
  WHERE size_a IS NOT NULL AND TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(size_a, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+')
        THEN regexp_replace(size_a, '^\\s+|\\s+$', '', 'g') END AS INTEGER) IS NULL
UNION ALL SELECT decision_id, 'size_b', size_b, 'unparsed' FROM cur
  WHERE size_b IS NOT NULL AND TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(size_b, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+')
        THEN regexp_replace(size_b, '^\\s+|\\s+$', '', 'g') END AS INTEGER) IS NULL"""

IMPORT_CSV_LOGS_SQL = f"""WITH {TRAIN_CTES},
{HOLDOUT_CTES}
SELECT 'train' AS split, * FROM clean UNION ALL BY NAME SELECT 'test' AS split, * FROM hclean"""
