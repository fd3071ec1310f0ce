"""Streaming versions of the log jobs.

Every job reads landing files with a declared schema, keeps its state in the
checkpointed state store, and writes each micro-batch idempotently: outputs
are filed under ``batch_id=<id>`` with dynamic partition overwrite, so a
batch replayed after a restart replaces its own output instead of adding to
it.  Results therefore do not depend on batch sizes or on where a stream was
stopped and restarted.

Re-sends replace earlier deliveries of a decision. The state store holds the latest
delivery of each, every batch writes the decisions it touched, and the last row
written for a decision counts. So a replaced version drops out of counts and costs
without a function of our own in the stream.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from logpolicy.functions.numbers import utc_date
from logpolicy.operators.candidates import outcome_to_cost
from logpolicy.operators.evaluate import REPORT_COLUMNS, parse_predictions, split_of
from logpolicy.operators.prepare import clean_log, current_rows, latest_by_key
from logpolicy.operators.profile import group_counts
from logpolicy.session import job_dir
from logpolicy.sources.tables import SCHEMAS, read_table
from logpolicy.spec import DEFAULT_SPEC

COUNTED_FIELDS = ["ingested_at", "outcome", "action", "segment", "logged_at"]


def landing_stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None,
                   pattern: str | None = None) -> DataFrame:
    """A stream over the landing files of ``table`` in ``folder`` (by default ``<table>.parquet``, a file or a folder of files)."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # Braces make any name a pattern; a stream takes a single file by a pattern only.
    return reader.parquet(f"{folder.rstrip('/')}/{{{pattern or f'{table}.parquet'}}}")


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch under ``batch_id=<id>``, replacing that batch's earlier output if any."""
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    schema = StructType([*schema.fields, StructField("batch_id", IntegerType())])
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":  # other than that no batch has been written yet
            raise
        return spark.createDataFrame([], schema)


# --- current decisions ---------------------------------------------------------

def run_current_decisions(stream: DataFrame, out: str) -> None:
    """Upsert the latest delivery per decision into ``out/upserts``; state lives in ``out/checkpoint``."""
    others = [c for c in stream.columns if c != "decision_id"]
    latest = stream.groupBy("decision_id").agg(F.max_by(F.struct(*others), "ingested_at").alias("r"))
    rows = latest.select("decision_id", *[F.col(f"r.{c}").alias(c) for c in others])
    _run(rows.writeStream.outputMode("update")
         .foreachBatch(lambda df, bid: append_batch(df, f"{out}/upserts", bid)), f"{out}/checkpoint")


def current_table(spark: SparkSession, out: str, schema: StructType) -> DataFrame:
    """The keyed table: for each decision the row of its last upsert."""
    ups = _read_batches(spark, f"{out}/upserts", schema)
    return latest_by_key(ups, "decision_id", "batch_id").drop("batch_id")


def stream_current_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Latest delivery of every decision, maintained from the landing stream of the training log."""
    stream, out = landing_stream(spark, root, "decision_log"), job_dir(spark, "stream_current_decisions")
    run_current_decisions(stream, out)
    return current_table(spark, out, stream.schema).select(*stream.columns)


# --- counts and costs of current decisions ----------------------------------------

def current_counts(current: DataFrame) -> DataFrame:
    """Current decisions per raw action and outcome (null outcome as ``'0'``)."""
    return group_counts(current.fillna({"outcome": "0"}), ["action", "outcome"])


def daily_costs(current: DataFrame) -> DataFrame:
    """Per UTC date of ``logged_at`` and action of the set: current cleaned decisions and their mean cost."""
    c = current.filter(F.col("segment").isin(list(DEFAULT_SPEC.segment_fill)) & F.col("action").isin(list(DEFAULT_SPEC.actions)))
    cost = outcome_to_cost(F.coalesce("outcome", F.lit("0")))
    return (c.groupBy(utc_date(F.col("logged_at")).alias("decision_date"), "action")
            .agg(F.count(F.lit(1)).alias("decisions"), F.avg(cost).alias("mean_cost")))


def _current_of_stream(spark: SparkSession, root: str, job: str) -> DataFrame:
    """Run the landing stream of the training log with only the columns that counts and costs need."""
    stream, out = landing_stream(spark, root, "decision_log").select("decision_id", *COUNTED_FIELDS), job_dir(spark, job)
    run_current_decisions(stream, out)
    return current_table(spark, out, stream.schema)


def stream_action_outcome_counts(spark: SparkSession, root: str) -> DataFrame:
    """Action by outcome counts of current decisions, maintained while the log lands."""
    return current_counts(_current_of_stream(spark, root, "stream_action_outcome_counts"))


def stream_daily_logged_costs(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean logged cost per action, late rows updating their own date."""
    return daily_costs(_current_of_stream(spark, root, "stream_daily_logged_costs"))


# --- labelled holdout -----------------------------------------------------------

def run_labelled_holdout(outcomes: DataFrame, holdout_current: DataFrame, out: str) -> None:
    """Upsert the latest outcome of known held-out decisions; outcomes of unknown ids go to ``out/held_aside``."""
    ids = holdout_current.select("decision_id")
    known = outcomes.join(ids, "decision_id", "inner")
    latest = known.groupBy("decision_id").agg(F.max_by(F.struct("outcome", "recorded_at"), "recorded_at").alias("r"))
    rows = latest.select("decision_id", "r.outcome", "r.recorded_at")
    _run(rows.writeStream.outputMode("update")
         .foreachBatch(lambda df, bid: append_batch(df, f"{out}/outcomes", bid)), f"{out}/checkpoint")
    unknown = outcomes.join(ids, "decision_id", "left_anti")
    _run(unknown.writeStream.outputMode("append")
         .foreachBatch(lambda df, bid: append_batch(df, f"{out}/held_aside", bid)), f"{out}/checkpoint_aside")


def labelled_holdout_table(spark: SparkSession, out: str, holdout_current: DataFrame) -> DataFrame:
    found = _read_batches(spark, f"{out}/outcomes", SCHEMAS["holdout_outcomes"])
    outcomes = latest_by_key(found, "decision_id", "batch_id").select("decision_id", "outcome")
    return clean_log(holdout_current.join(outcomes, "decision_id", "inner"))


def stream_labelled_holdout(spark: SparkSession, root: str) -> DataFrame:
    """The labelled holdout kept current while outcomes arrive, corrections applied."""
    out = job_dir(spark, "stream_labelled_holdout")
    hold = current_rows(read_table(spark, root, "holdout_log"))
    run_labelled_holdout(landing_stream(spark, root, "holdout_outcomes"), hold, out)
    return labelled_holdout_table(spark, out, hold)


# --- run report -----------------------------------------------------------------

def run_prediction_report(lines: DataFrame, logged: DataFrame, out: str) -> None:
    """Maintain per-run matched counts and cost sums; each batch rewrites the small report table."""
    parsed = parse_predictions(lines, ("n", "pred_type"))
    p = parsed.select("n", "pred_type", split_of(F.col("pred_type")).alias("split"), "decision_id", "action_index")
    matched = (p.join(logged.select("split", "decision_id", "action_index", "cost"),
                      ["split", "decision_id", "action_index"], "inner")
               .dropDuplicates(["n", "pred_type", "decision_id"]))
    sums = matched.groupBy("n", "pred_type", "split").agg(F.count(F.lit(1)).alias("M"), F.sum("cost").alias("S"))
    totals = logged.groupBy("split").agg(F.count(F.lit(1)).alias("total_N"))

    def write(df: DataFrame, bid: int) -> None:
        r = df.join(F.broadcast(totals), "split").select(
            "n", "pred_type", F.col("M").alias("total_user"), (F.lit(3.0) * F.col("S") / F.col("M")).alias("avg_loss_ips"),
            (F.col("S") / F.col("M")).alias("avg_loss_0"), "total_N",
            (F.lit(3.0) * F.col("S") / F.col("total_N")).alias("avg_loss_only_matched"),
            (F.col("M") / F.col("total_N")).alias("match_rate"))
        r.write.mode("overwrite").parquet(f"{out}/report")

    _run(sums.writeStream.outputMode("complete").foreachBatch(write), f"{out}/checkpoint")


def stream_prediction_report(spark: SparkSession, root: str) -> DataFrame:
    """The run report, updated while prediction lines arrive."""
    from logpolicy.plans.evaluate import logged_side
    out = job_dir(spark, "stream_prediction_report")
    logged = logged_side(spark, root, with_prob=False).select("split", "decision_id", "action_index", "cost")
    logged.write.mode("overwrite").parquet(f"{out}/logged")
    logged = spark.read.parquet(f"{out}/logged")
    run_prediction_report(landing_stream(spark, root, "predictions"), logged, out)
    # Without any match the stream may never write a report.
    kinds = {"n": "int", "pred_type": "string", "total_user": "bigint", "total_N": "bigint"}
    schema = StructType.fromDDL(", ".join(f"{c} {kinds.get(c, 'double')}" for c in REPORT_COLUMNS))
    return _read_batches(spark, f"{out}/report", schema).select(*REPORT_COLUMNS)
