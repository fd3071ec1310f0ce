"""Small building blocks for logs of other shapes, and logs that arrive as comma-separated files."""

import pytest
from pyspark.sql import functions as F

from logpolicy.operators.candidates import expand_candidates, logged_rows
from logpolicy.operators.evaluate import match_predictions, tag_run, uplift_intervals
from logpolicy.operators.features import feature_rows, hashed_rows
from logpolicy.operators.prepare import (cast_project, clean_log, fill_by_group, fill_constants, filter_segment, select_by_prefix,
                                         union_segments)
from logpolicy.operators.profile import decision_count, feature_levels
from logpolicy.operators.propensity import attach_propensity, in_set_propensity
from logpolicy.plans import evaluate, profile
from logpolicy.plans.learn import fit_table_policy, table_cost_model_by_limit
from logpolicy.sources.tables import read_csv, read_table, write_csv
from tests.test_units import log_frame


@pytest.fixture(scope="module")
def people(spark):
    return spark.createDataFrame([(1, "male", None, "7"), (2, "female", None, "x"), (3, None, 5.0, None), (3, None, 5.0, None)],
                                 "id long, s_kind string, s_age double, size string")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_fills_casts_and_segments(people):
    assert rows(fill_constants(people, {"size": "0", "absent": 1}).select("size")) == [("0",), ("0",), ("7",), ("x",)]
    ages = {"male": 30.0, "female": 28.0}
    assert rows(fill_by_group(people, "s_age", "s_kind", ages).select("id", "s_age")) == [(1, 30.0), (2, 28.0)]
    assert fill_by_group(people, "s_age", "s_kind", ages, keep_others=True).count() == 4
    parts = [filter_segment(people, "s_kind", k) for k in ("male", "female")]
    assert rows(union_segments(*parts, parts[0]).select("id")) == [(1,), (1,), (2,)]
    assert rows(cast_project(people, {"id": None, "size": "int"})) == [(1, 7), (2, None), (3, None), (3, None)]
    assert select_by_prefix(people, "s_").columns == ["s_kind", "s_age"]
    assert rows(decision_count(people, ("id",))) == [(1, 1), (2, 1), (3, 2)]
    assert rows(tag_run(people.select("id"), 2, "test")) == [(1, 2, "test"), (2, 2, "test"), (3, 2, "test"), (3, 2, "test")]


def test_propensities_and_logged_candidates(spark):
    log = log_frame(spark, [(i, "1", a, "male", "1", "0", "0", "A", "2", None, "S") for i, a in enumerate("1129")])
    probs = in_set_propensity(log)
    assert rows(probs.select("action", "prob")) == [("1", 0.5), ("2", 0.25)]
    assert rows(attach_propensity(log, probs).select("decision_id", "prob")) == [(0, 0.5), (1, 0.5), (2, 0.25), (3, None)]
    assert rows(logged_rows(expand_candidates(clean_log(log))).select("decision_id", "action_index")) == [(0, 0), (1, 0), (2, 1)]


@pytest.mark.parametrize("zone", ["UTC", "America/St_Johns"])
def test_tables_survive_comma_separated_files(spark, data_dir, tmp_path, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        log = read_table(spark, f"{data_dir}/sf0.001", "decision_log").limit(300)
        # Made-up fields with every character that needs care.
        odd = ['a "quoted", one', "two\nlines", " spaces ", "", "back\\slash\\", "\r\nbreak", '"', ",", "#", "é\u2028", "\\N", "null", "lone\rreturn", "\r", '\\"', "\n", "NULL", "\t", "'", '""']
        rows_ = [(i, *(odd[(i + k) % len(odd)] if k != i % 10 else None for k in range(10)), *log.first()[11:]) for i in range(-9, 11)]
        both = log.union(spark.createDataFrame(rows_, log.schema))
        path = str(tmp_path / "csv")
        write_csv(both, path)
        assert rows(read_csv(spark, path, "decision_log")) == rows(both)
        write_csv(both.limit(0), path)
        assert read_csv(spark, path, "decision_log").count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_uplift_is_the_difference_of_the_reported_costs(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    report = {(r.n, r.pred_type): r.avg_loss_only_matched for r in evaluate.policy_report_logged(spark, root).collect()}
    logged = {r.split: r.mean_cost for r in profile.logging_policy_cost(spark, root).collect()}
    found = evaluate.policy_uplift_intervals(spark, root).collect()
    assert {(r.n, r.pred_type): r.uplift for r in found} == pytest.approx({k: v - logged["test"] for k, v in report.items()})
    one = spark.createDataFrame([("test", 1, 0, -1, 0.5)], "split string, decision_id long, action_index int, cost int, prob double")
    preds = spark.createDataFrame([(1, "test", 1, 0)] * 2, "n int, pred_type string, decision_id long, action_index int")
    assert rows(uplift_intervals(match_predictions(preds, one, ("prob",)), one)) == [(1, "test", 1, 1, -1.0, None, None, None, 1.0)]


def test_every_feature_has_a_profile_row(spark):
    log = clean_log(log_frame(spark, [(1, "1", "1", "male", "-0", "1", "x", "A 1", "2", "C1", "S"), (2, "1", "1", "male", "0.0", "1", None, "A1", None, None, "s")]))
    profile_of = {r[0]: tuple(r)[1:] for r in feature_levels(log, log.where("decision_id = 2").withColumn("channel", F.lit("new"))).collect()}
    assert profile_of == {"segment": (2, 1, 0, 2, 1, 0), "balance": (2, 1, 0, 2, 1, 0), "size_a": (2, 1, 0, 2, 1, 0), "size_b": (1, 1, 1, 1, 1, 0),
                          "ticket": (2, 1, 0, 2, 1, 0), "price": (1, 1, 1, 1, 0, 0), "slot": (2, 2, 2, 1, 1, 0), "channel": (2, 2, 2, 1, 1, 1)}
    assert rows(feature_levels(log.limit(0), log.limit(0))) == sorted((c, 0, 0, 0, 0, 0, 0) for c in profile_of)


def test_policy_scores_are_the_mean_logged_costs(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    key = ["n", "segment", "size_a", "size_b", "action"]
    costs = {tuple(r[k] for k in key): r.c_hat for r in table_cost_model_by_limit(spark, root).collect()}
    policy = fit_table_policy(spark, root).collect()
    assert len(policy) >= len(costs) > 0
    assert all(r.score == costs.get(tuple(r[k] for k in key), 0.0) for r in policy)


def test_crosses_are_merged_inside_each_candidate(spark):
    kind = "array<struct<name:string,value:double>>"
    cands = spark.createDataFrame([(1, 0, [("x", 2.0), ("x", 3.0)], [("p", 1.0)], []), (2, 1, [("x", 2.0)], [], [])],
                                  f"decision_id long, action_index int, s {kind}, a {kind}, i {kind}")
    found = feature_rows(cands, ("ss", "sai"))
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert {(r.decision_id, r.feature): r.value for r in found.collect()} == {
        (1, "s^x"): 5.0, (1, "a^p"): 1.0, (1, "s^x*s^x"): 19.0, (2, "s^x"): 2.0, (2, "s^x*s^x"): 4.0}
    one_slot = hashed_rows(cands, ("ss",), bits=0)
    assert "Exchange" not in one_slot._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, one_slot.collect())) == [(1, 0, 0, 25.0), (2, 1, 0, 6.0)]
