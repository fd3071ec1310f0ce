"""The linear learner: its sums against plain least squares on hashed features, and its jobs against the planted rule."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from logpolicy.operators.candidates import expand_candidates
from logpolicy.operators.features import hashed_rows, limit_features
from logpolicy.operators.linear import RIDGE, LinearPolicies, context_kind, fit_policies, log_sums
from logpolicy.operators.prepare import clean_log
from logpolicy.plans import evaluate, learn, profile
from logpolicy.plans.common import holdout_clean, training_clean
from tests.compare import data_root
from tests.test_units import log_frame


@pytest.fixture(scope="module")
def log(spark):
    """An invented log of 120 decisions with missing and unparsed numbers, and actions outside the set."""
    draw = random.Random(5)
    rows = [(i, str(draw.randint(0, 1)), draw.choice("1123334"), draw.choice(["male", "female"]), draw.choice([None, "2.5", "40", "x"]),
             draw.choice(["0", "1", "?"]), draw.choice(["0", "2"]), "t", draw.choice(["3", "8.5", None]), None, "S") for i in range(120)]
    return clean_log(log_frame(spark, rows)).withColumn("block", (F.col("decision_id") / 30).cast("int")).cache()


def plain_least_squares(log, limit):
    """Scores of every candidate from dense matrices, fitted in two steps on each candidate's hashed features."""
    cands = expand_candidates(log, symmetric=True)
    labels = {(r.decision_id, r.action_index): r for r in cands.collect()}
    found = hashed_rows(limit_features(cands, limit)).toPandas().pivot_table(index=["decision_id", "action_index"], columns="index", values="value", fill_value=0)
    x, rows = found.to_numpy(), [labels[k] for k in found.index]

    def fit(x, y, weights):
        scale = np.sqrt((x**2).sum(0))
        scale[scale == 0] = 1
        return np.linalg.solve((x / scale).T @ (x / scale) + RIDGE * np.eye(x.shape[1]), (x / scale).T @ (y * weights)) / scale

    chosen = np.array([r.action_chosen == 1 for r in rows])
    cost, prob = np.array([r.cost if r.action_chosen else 0 for r in rows]), np.array([r.prob if r.action_chosen else 1 for r in rows])
    c_hat = x @ fit(x[chosen], cost[chosen], 1)
    scores = x @ fit(x, np.where(chosen, c_hat + (cost - c_hat) / prob, c_hat), 1)
    return {k: s for k, s in zip(found.index, scores)}


@pytest.mark.parametrize("limit", [1, 2, 4])
def test_sums_give_plain_least_squares(log, limit):
    expected = plain_least_squares(log, limit)
    policies = fit_policies(log_sums(log), (limit,))
    for r in log.select("decision_id", "balance", "size_a", "size_b", *context_kind()).collect():
        for a in range(3):
            numbers = [x or 0 for x in (r.balance, r.size_a, r.size_b)]
            score = sum(policies.weights[limit, 1][f.slot] * f.factor * np.prod([x**p for x, p in zip(numbers, f.powers)])
                        for f in policies.features.of(r.tokens, r.known, a, limit))
            assert score == pytest.approx(expected[r.decision_id, a], abs=1e-4)


def test_saved_policies_predict_alike_and_only_from_earlier_blocks(spark, log, tmp_path):
    def predictions(rows):
        policies = fit_policies(log_sums(rows, blocks=4), (1, 3))
        policies.save(spark, str(tmp_path / "policies"))
        loaded = LinearPolicies.load(spark, str(tmp_path / "policies"))
        assert loaded == policies
        return {(r.n, r.decision_id): (r.block, r.action_index) for r in loaded.predict(rows, ("block",), progressive=True).collect()}

    before = predictions(log)
    after = predictions(log.withColumn("outcome", F.when(F.col("block") == 2, F.lit("1")).otherwise(F.col("outcome"))))
    assert len(before) == 240 and all(a == 0 for b, a in before.values() if b == 0)
    assert all(before[k] == after[k] for k in before if before[k][0] <= 2)
    nothing = fit_policies(log_sums(log.limit(0)), (1,))
    assert {r.action_index for r in nothing.predict(log).collect()} == {0}


def test_reports_come_close_to_the_best_action_of_each_segment(spark):
    root = data_root("sf0.1")
    best = {r.segment: int(r.action) - 1 for r in profile.best_action_per_segment(spark, root).collect()}
    rule = F.when(F.col("segment") == "female", best["female"]).otherwise(best["male"])
    logged = evaluate.logged_side(spark, root).cache()
    preds = logged.select(F.lit(0).alias("n"), F.col("split").alias("pred_type"), "decision_id", rule.alias("action_index"))
    bar = {r.pred_type: r.ips_logged for r in evaluate.report_both_ways(preds, logged).collect()}

    report = learn.linear_sweep_report(spark, root).collect()
    assert {(r.n, r.pred_type) for r in report} == {(n, s) for n in range(1, 6) for s in ("train", "train_as_test", "test")}
    assert all(r.ips_logged <= bar["test" if r.pred_type == "test" else "train"] + 0.04 for r in report)
    lowest = min((r.avg_loss_only_matched, r.n) for r in report if r.pred_type == "test")
    assert [(r.avg_loss_only_matched, r.n) for r in report if r.best] == [lowest]

    chosen = learn.train_linear_policy(spark, root).join(holdout_clean(spark, root).select("decision_id", "segment"), "decision_id")
    assert chosen.where(F.col("action_index") == rule).count() >= 0.8 * chosen.count() > 8000


def test_every_block_after_the_first_beats_the_logging_policy(spark):
    root = data_root("sf0.1")
    best = {r.segment: int(r.action) - 1 for r in profile.best_action_per_segment(spark, root).collect()}
    train = learn._blocked_log(spark, root, learn.job_dir(spark, "test"))
    rule = F.when(F.col("segment") == "female", best["female"]).otherwise(best["male"])
    bar = {r.block: r.policy_cost for r in learn.progressive_quality(train.withColumn("action_index", rule), learn.action_statistics(train)).collect()}
    rows = learn.progressive_linear_quality(spark, root).collect()
    assert sorted(r.block for r in rows) == list(range(10)) and sum(r.decisions for r in rows) == training_clean(spark, root).count()
    assert all(r.policy_cost < r.logging_cost and r.policy_cost <= bar[r.block] + 0.04 for r in rows if r.block)


def test_decisions_are_scored_by_plain_sums(log, capsys):
    fit_policies(log_sums(log), (1, 2)).predict(log).explain()
    plan = capsys.readouterr().out
    assert "array_min" in plan and "zip_with" not in plan
