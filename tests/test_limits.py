"""Inputs at the edges of what a log may hold: signed ids, huge prices, other time zones, runs without a match."""

import datetime as dt

from pyspark.sql import functions as F

from logpolicy.functions.numbers import utc_date
from logpolicy.operators import learn as learn_operators
from logpolicy.operators.evaluate import match_predictions
from logpolicy.operators.examples import log_to_adf
from logpolicy.operators.prepare import clean_log, latest_by_key
from logpolicy.plans import learn
from logpolicy.sources.adf import read_adf, read_adf_records, write_adf
from logpolicy.sources.predictions import read_predictions, write_prediction_lines
from tests.compare import assert_same, data_root, duck
from tests.test_units import log_frame


def test_signed_ids_and_huge_prices_survive(spark, tmp_path):
    log = log_frame(spark, [(-7, "1", "1", "male", "1", "0", "0", "A", "1234567890123456789012", None, "S"),
                            (8, "0", "2", "female", "1", "0", "0", "B", "20.25", None, "S")])
    path = str(tmp_path / "adf")
    write_adf(log_to_adf(clean_log(log)), path)
    assert {r.decision_id for r in read_adf_records(spark, path).collect()} == {-7, 8}
    assert {r.decision_id for r in read_adf(spark, path).select("decision_id").collect()} == {-7, 8}


def test_dates_are_utc_in_any_session(spark):
    moment = spark.createDataFrame([(1_767_225_599_999_999,), (1_767_225_600_000_000,)], "u long").select(F.timestamp_micros("u").alias("t"))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        days = [r[0] for r in moment.orderBy("t").select(utc_date(F.col("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert days == [dt.date(2025, 12, 31), dt.date(2026, 1, 1)]


def test_unused_columns_are_not_read(spark, tmp_path):
    path = str(tmp_path / "log")
    spark.range(5).selectExpr("id % 2 AS k", "id AS at", "id AS used", "id AS surplus").write.parquet(path)
    latest = latest_by_key(spark.read.parquet(path), "k", "at").select("k", "used")
    assert "surplus" not in latest._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, latest.collect())) == [(0, 4), (1, 3)]


def test_writing_one_run_leaves_others(spark, tmp_path):
    path = str(tmp_path / "runs")
    lines = lambda n, value: spark.createDataFrame([(n, "test", value)], "n int, pred_type string, value string")
    write_prediction_lines(lines(1, "0 5").union(lines(2, "1 5")), path)
    write_prediction_lines(lines(2, "2 5"), path)
    assert sorted((r.n, r.value) for r in read_predictions(spark, path).collect()) == [(1, "0 5"), (2, "2 5")]


def test_large_key_tables_are_joined_in_shares(spark, monkeypatch):
    root = data_root("sf0.001")
    monkeypatch.setattr(learn_operators, "BROADCAST_ROWS", 0)
    for job in ("dr_costs_by_limit", "progressive_table"):
        assert_same(getattr(learn, job)(spark, root), duck(root, getattr(learn, f"{job.upper()}_SQL")))


def test_each_task_writes_its_own_prediction_lines(spark, tmp_path):
    path = str(tmp_path / "runs")
    lines = spark.range(0, 12, 1, 3).select(F.explode(F.array(F.lit(1), F.lit(2))).alias("n"), F.lit("test").alias("pred_type"),
                                            F.concat(F.lit("0 "), F.col("id").cast("string")).alias("value"))
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    write_prediction_lines(lines, path)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before
    assert [len(list((tmp_path / "runs" / f"n={n}" / "pred_type=test").glob("*.txt"))) for n in (1, 2)] == [3, 3]
    assert sorted((r.n, r.value) for r in read_predictions(spark, path).collect()) == sorted((n, f"0 {i}") for n in (1, 2) for i in range(12))


def test_runs_are_packed_before_they_meet_the_log(spark, capsys):
    logged = spark.createDataFrame([("train", 5, 0, 1), ("train", 5, 0, 1), ("test", 5, 1, -1)], "split string, decision_id long, action_index int, cost int")
    runs = [(n, t, 5, a) for n in (-9, 0, 7, 8, 40) for t in ("train", "train_as_test", "test", "other") for a in (0, 0, 1)]
    found = match_predictions(spark.createDataFrame(runs, "n int, pred_type string, decision_id long, action_index int"), logged)
    assert sorted((r.n, r.pred_type, r.split, r.action_index, r.cost) for r in found.collect()) == sorted(
        (n, t, "test" if t == "test" else "train", int(t == "test"), -1 if t == "test" else 1) for n in (-9, 0, 7, 8, 40) for t in ("train", "train_as_test", "test"))
    found.explain()
    steps = [line for line in capsys.readouterr().out.splitlines() if "hashpartitioning" in line or "Aggregate(keys=" in line]
    assert steps and not any("pred_type" in line for line in steps)
