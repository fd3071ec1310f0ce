"""Streams give the batch result whatever the batch sizes, also across a stop and restart."""

import pyarrow.parquet as pq

from logpolicy.operators.prepare import current_rows
from logpolicy.operators.profile import group_counts
from logpolicy.sources.tables import SCHEMAS, read_table
from logpolicy.streaming import jobs
from tests.compare import data_root, spark_rows


def _land(src: str, folder, parts: range, pieces: int = 4) -> None:
    """Copy row slices of a table into landing files, in landing order."""
    table = pq.read_table(src)
    step = -(-table.num_rows // pieces)
    for i in parts:
        pq.write_table(table.slice(i * step, step), str(folder / f"decision_log-{i:03d}.parquet"))


def test_counts_and_current_rows_survive_restart(spark, tmp_path):
    root = data_root("sf0.001")
    landing = tmp_path / "landing"
    landing.mkdir()
    out = str(tmp_path / "out")
    _land(f"{root}/decision_log.parquet", landing, range(0, 2))
    stream = lambda: jobs.landing_stream(spark, str(landing), "decision_log", max_files=1, pattern="decision_log-*.parquet")
    jobs.run_current_decisions(stream(), out)
    _land(f"{root}/decision_log.parquet", landing, range(2, 4))
    jobs.run_current_decisions(stream(), out)

    assert spark.read.parquet(f"{out}/upserts").select("batch_id").distinct().count() >= 4
    cur = jobs.current_table(spark, out, stream().schema)
    batch = current_rows(read_table(spark, root, "decision_log"))
    assert spark_rows(cur, batch.columns) == spark_rows(batch, batch.columns)
    expected = group_counts(batch.fillna({"outcome": "0"}), ["action", "outcome"])
    assert spark_rows(jobs.current_counts(cur), expected.columns) == spark_rows(expected)


def test_streams_without_rows_give_empty_results(spark, tmp_path):
    spark.createDataFrame([], SCHEMAS["decision_log"]).write.parquet(str(tmp_path / "decision_log.parquet"))
    assert jobs.stream_action_outcome_counts(spark, str(tmp_path)).count() == 0
    assert jobs.stream_daily_logged_costs(spark, str(tmp_path)).count() == 0


def test_streams_read_tables_of_several_files(spark, tmp_path):
    at = "timestamp'2026-01-01 00:00:00'"
    rows = spark.range(40).selectExpr("id AS decision_id", "'1' AS action", "'male' AS segment", *[
        f"'1' AS {c}" for c in ("balance", "size_a", "size_b", "ticket", "price", "slot", "channel")], f"{at} AS logged_at", f"{at} AS ingested_at", "'a' AS source_file")
    rows.repartition(3).write.parquet(str(tmp_path / "holdout_log.parquet"))
    outcomes = spark.range(10, 50).selectExpr("id AS decision_id", "'1' AS outcome", f"{at} AS recorded_at")
    outcomes.repartition(3).write.parquet(str(tmp_path / "holdout_outcomes.parquet"))
    found = jobs.stream_labelled_holdout(spark, str(tmp_path)).select("decision_id").collect()
    assert sorted(r.decision_id for r in found) == list(range(10, 40))


def test_labelled_holdout_without_outcomes_is_empty(spark, tmp_path):
    for name in ("holdout_log", "holdout_outcomes"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert jobs.stream_labelled_holdout(spark, str(tmp_path)).count() == 0


def test_replayed_batch_replaces_its_output(spark, tmp_path):
    df = spark.createDataFrame([(1,)], "x int")
    path = str(tmp_path / "sink")
    jobs.append_batch(df, path, 0)
    jobs.append_batch(df, path, 0)
    jobs.append_batch(df, path, 1)
    assert spark.read.parquet(path).count() == 2


def test_daily_costs_equal_the_batch_figures(spark):
    from pyspark.sql import functions as F

    from logpolicy.operators.candidates import outcome_to_cost
    from logpolicy.plans.common import training_clean

    root = data_root("sf0.001")
    got = jobs.stream_daily_logged_costs(spark, root)
    clean = training_clean(spark, root).filter(F.col("action").isin("1", "2", "3"))
    expected = (clean.groupBy(F.to_date("logged_at").alias("decision_date"), "action")
                .agg(F.count(F.lit(1)).alias("decisions"), F.avg(outcome_to_cost(F.col("outcome"))).alias("mean_cost")))
    cols = ["decision_date", "action", "decisions", "mean_cost"]
    assert spark_rows(got, cols) == spark_rows(expected, cols)
