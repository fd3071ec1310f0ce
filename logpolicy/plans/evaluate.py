"""Evaluation jobs: parse prediction runs, match them to the log and report IPS losses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpolicy.functions.numbers import utc_date
from logpolicy.operators.candidates import action_statistics, action_to_index, outcome_to_cost
from logpolicy.operators.evaluate import (REPORT_COLUMNS, best_run, describe_costs, ips_weight, loss_by_period,
                                          match_predictions, matched_loss, parse_predictions, policy_report,
                                          prediction_histogram, uplift_intervals)
from logpolicy.plans.common import LOGGED_CTES, holdout_clean, in_set, training_clean, write_table
from logpolicy.session import job_dir
from logpolicy.sources.predictions import read_predictions, write_prediction_lines, write_predictions
from logpolicy.sources.tables import read_table

K = 3


def logged_split(clean: DataFrame, split: str, with_prob: bool = True) -> DataFrame:
    """Logged decisions of one split with position, cost, date, segment and (optionally) logged propensity.

    The propensity needs one more aggregate over the split, so reports with
    uniform weights leave it out.
    """
    idx = action_to_index(F.col("action"))
    prob = F.get(action_statistics(clean), idx)["prob"] if with_prob else F.lit(None).cast("double")
    return clean.filter(in_set()).select(
        F.lit(split).alias("split"), "decision_id", idx.alias("action_index"),
        outcome_to_cost(F.col("outcome")).alias("cost"),
        utc_date(F.col("logged_at")).alias("decision_date"), "segment", prob.alias("prob"))


def logged_side_of(train: DataFrame, hold: DataFrame, with_prob: bool = True) -> DataFrame:
    """Logged decisions of both splits from cleaned training and held-out logs."""
    return logged_split(train, "train", with_prob).unionByName(logged_split(hold, "test", with_prob))


def logged_side(spark: SparkSession, root: str, with_prob: bool = True) -> DataFrame:
    """Logged decisions of both splits: training for ``train``/``train_as_test``, the labelled holdout for ``test``."""
    return logged_side_of(training_clean(spark, root), holdout_clean(spark, root), with_prob)


def evaluate_runs(preds: DataFrame, logged: DataFrame, propensity: str = "uniform") -> DataFrame:
    """The report of every run in ``preds``; ``propensity`` is ``uniform`` (K = 3) or ``logged``."""
    if propensity == "uniform":
        logged = logged.drop("prob").withColumn("prob", F.lit(None).cast("double"))
    matched = match_predictions(preds, logged, ("prob",))
    weighted = ips_weight(matched, K, None if propensity == "uniform" else "prob")
    return policy_report(weighted, logged)


def report_both_ways(preds: DataFrame, logged: DataFrame) -> DataFrame:
    """The uniform report of every run, with ``ips_logged``, the whole-log estimate weighted by logged propensities."""
    matched = ips_weight(match_predictions(preds, logged, ("prob",)), K)
    return policy_report(matched.withColumn("ips_logged", F.col("cost") / F.col("prob")), logged, ("ips_logged",))


def parsed_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Prediction lines that carry a whole-number position and id."""
    return parse_predictions(read_table(spark, root, "predictions")).select(
        "source_file", "line_no", "n", "pred_type", "action_index", "decision_id")


def evaluate_prediction_runs(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: one IPS report row per run, read from run folders and written partitioned by run key."""
    out = job_dir(spark, "evaluate_prediction_runs")
    write_prediction_lines(read_table(spark, root, "predictions"), f"{out}/runs")
    preds = parse_predictions(read_predictions(spark, f"{out}/runs"))
    report = evaluate_runs(preds, logged_side(spark, root, with_prob=False))
    report.write.mode("overwrite").partitionBy("n", "pred_type").parquet(f"{out}/report")
    return spark.read.schema(report.schema).parquet(f"{out}/report").select(*REPORT_COLUMNS)


def _matched(spark: SparkSession, root: str) -> DataFrame:
    return match_predictions(parsed_predictions(spark, root), logged_side(spark, root, with_prob=False), ("prob", "decision_date"))


def matched_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Run and decision where the policy picked the logged action, with its cost."""
    return _matched(spark, root).select("n", "pred_type", "decision_id", "action_index", "cost")


def ips_weighted_matches(spark: SparkSession, root: str) -> DataFrame:
    """Matched costs weighted by the number of actions (uniform propensity)."""
    return ips_weight(_matched(spark, root), K).select("n", "pred_type", "decision_id", "cost", "num_action", "weighted_cost")


def matched_loss_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Matched decisions and mean weighted and raw costs per run."""
    return matched_loss(ips_weight(_matched(spark, root), K))


def policy_report_logged(spark: SparkSession, root: str) -> DataFrame:
    """The run report weighted by logged propensities of each split."""
    return evaluate_runs(parsed_predictions(spark, root), logged_side(spark, root), "logged")


def policy_uplift_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Whether each prediction run beats the logging policy on the same decisions, with 95% intervals."""
    logged = logged_side(spark, root)
    return uplift_intervals(match_predictions(parsed_predictions(spark, root), logged, ("prob",)), logged)


def loss_by_decision_date(spark: SparkSession, root: str) -> DataFrame:
    """Matched-loss metrics per run and UTC decision date."""
    return loss_by_period(ips_weight(_matched(spark, root), K))


def describe_matched_costs(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of raw and weighted matched costs per run."""
    return describe_costs(ips_weight(_matched(spark, root), K))


def best_feature_limit(spark: SparkSession, root: str) -> DataFrame:
    """The feature limit with the lowest held-out IPS loss."""
    return best_run(evaluate_runs(parsed_predictions(spark, root), logged_side(spark, root, with_prob=False)))


def prediction_position_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Parsed prediction lines per run and position."""
    return prediction_histogram(parsed_predictions(spark, root))


def file_prediction_runs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct parsed predictions, filed as ``<position> <id>`` lines in run folders and read back."""
    out = f"{job_dir(spark, 'file_prediction_runs')}/runs"
    runs = parsed_predictions(spark, root).select("n", "pred_type", "decision_id", "action_index").distinct()
    write_predictions(runs, out)
    return (parse_predictions(read_predictions(spark, out))
            .select("n", "pred_type", "decision_id", "action_index"))


def fixed_rule_report(spark: SparkSession, root: str) -> DataFrame:
    """A fixed rule as a policy: action 1 for ``female``, 3 for ``male``, on both splits (n = 0).

    Adds ``ips_logged``, the whole-log estimate weighted by logged propensities.
    """
    logged = logged_side(spark, root)
    preds = logged.select(F.lit(0).alias("n"), F.col("split").alias("pred_type"), "decision_id",
                          F.when(F.col("segment") == "female", 0).when(F.col("segment") == "male", 2).alias("action_index"))
    return report_both_ways(preds, logged).select(*REPORT_COLUMNS, "ips_logged")


# --- reference SQL (DuckDB) -------------------------------------------------

_PARSED = """parsed AS (
  SELECT source_file, line_no, n, pred_type,
         TRY_CAST(regexp_replace(string_split(value, ' ')[1], '^\\s+|\\s+$', '', 'g') AS INTEGER) AS action_index,
         TRY_CAST(regexp_replace(string_split(value, ' ')[2], '^\\s+|\\s+$', '', 'g') AS BIGINT) AS decision_id,
         regexp_full_match(regexp_replace(string_split(value, ' ')[1], '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+')
           AND regexp_full_match(regexp_replace(string_split(value, ' ')[2], '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+') AS ok
  FROM predictions),
good AS (SELECT * FROM parsed WHERE ok AND action_index IS NOT NULL AND decision_id IS NOT NULL)"""

_PROBS = """probs AS (
  SELECT 'train' AS split, action, count(*) / (SELECT count(*) FROM clean) AS p FROM clean GROUP BY action
  UNION ALL
  SELECT 'test', action, count(*) / (SELECT count(*) FROM hclean) FROM hclean GROUP BY action),
lp AS (SELECT l.*, p.p FROM logged l JOIN probs p ON p.split = l.split AND p.action = CAST(l.action_index + 1 AS VARCHAR))"""

_MATCHED = f"""{LOGGED_CTES},
{_PARSED},
{_PROBS},
matched AS (
  SELECT DISTINCT g.n, g.pred_type, l.decision_id, l.action_index, l.cost, l.p, l.logged_at, l.split
  FROM good g JOIN lp l ON l.split = CASE WHEN g.pred_type = 'test' THEN 'test'
                                          WHEN g.pred_type IN ('train', 'train_as_test') THEN 'train' END
   AND l.decision_id = g.decision_id AND l.action_index = g.action_index),
totals AS (SELECT split, count(*) AS total_N FROM logged GROUP BY split)"""


def _report_sql(weight: str) -> str:
    return f"""WITH {_MATCHED}
SELECT n, pred_type, count(*) AS total_user, avg({weight}) AS avg_loss_ips, avg(cost) AS avg_loss_0,
       any_value(total_N) AS total_N, sum({weight}) / any_value(total_N) AS avg_loss_only_matched,
       count(*) / any_value(total_N) AS match_rate
FROM matched JOIN totals USING (split) GROUP BY n, pred_type"""


PARSED_PREDICTIONS_SQL = f"WITH {_PARSED}\nSELECT source_file, line_no, n, pred_type, action_index, decision_id FROM good"

EVALUATE_PREDICTION_RUNS_SQL = _report_sql("cost * 3.0")

POLICY_REPORT_LOGGED_SQL = _report_sql("cost / p")

POLICY_UPLIFT_INTERVALS_SQL = f"""WITH {_MATCHED},
d AS (
  SELECT r.n, r.pred_type, CASE WHEN m.decision_id IS NULL THEN 0 ELSE 1 / l.p END AS w, l.cost
  FROM (SELECT DISTINCT n, pred_type, split FROM matched) r JOIN lp l USING (split)
  LEFT JOIN matched m ON m.n = r.n AND m.pred_type = r.pred_type AND m.decision_id = l.decision_id)
SELECT n, pred_type, count(*) AS total_N, count(*) FILTER (WHERE w > 0) AS total_user, avg(w * cost - cost) AS uplift,
       stddev_samp(w * cost - cost) / sqrt(count(*)) AS std_error, uplift - 1.96 * std_error AS low,
       uplift + 1.96 * std_error AS high, sum(w) * sum(w) / sum(w * w) AS effective_N
FROM d GROUP BY n, pred_type"""

MATCHED_PREDICTIONS_SQL = f"WITH {_MATCHED}\nSELECT n, pred_type, decision_id, action_index, cost FROM matched"

IPS_WEIGHTED_MATCHES_SQL = (f"WITH {_MATCHED}\nSELECT n, pred_type, decision_id, CAST(cost AS DOUBLE) AS cost, "
                            "3 AS num_action, cost * 3.0 AS weighted_cost FROM matched")

MATCHED_LOSS_BY_RUN_SQL = (f"WITH {_MATCHED}\nSELECT n, pred_type, count(*) AS total_user, avg(cost * 3.0) AS avg_loss_ips, "
                           "avg(cost) AS avg_loss_0 FROM matched GROUP BY n, pred_type")

LOSS_BY_DECISION_DATE_SQL = (f"WITH {_MATCHED}\nSELECT n, pred_type, CAST(logged_at AS DATE) AS decision_date, "
                             "count(*) AS total_user, avg(cost * 3.0) AS avg_loss_ips, avg(cost) AS avg_loss_0 "
                             "FROM matched GROUP BY ALL")

DESCRIBE_MATCHED_COSTS_SQL = f"""WITH {_MATCHED}
SELECT n, pred_type, count(*) AS matches, avg(cost) AS cost_mean, stddev_samp(cost) AS cost_stddev,
       CAST(min(cost) AS DOUBLE) AS cost_min, CAST(max(cost) AS DOUBLE) AS cost_max,
       avg(cost * 3.0) AS weighted_mean, stddev_samp(cost * 3.0) AS weighted_stddev,
       min(cost * 3.0) AS weighted_min, max(cost * 3.0) AS weighted_max
FROM matched GROUP BY n, pred_type"""

BEST_FEATURE_LIMIT_SQL = f"""WITH r AS ({EVALUATE_PREDICTION_RUNS_SQL})
SELECT n, avg_loss_only_matched, match_rate FROM r WHERE pred_type = 'test'
ORDER BY avg_loss_only_matched, n LIMIT 1"""

PREDICTION_POSITION_HISTOGRAM_SQL = (f"WITH {_PARSED}\nSELECT n, pred_type, action_index, count(*) AS lines "
                                     "FROM good GROUP BY ALL")

FILE_PREDICTION_RUNS_SQL = f"WITH {_PARSED}\nSELECT DISTINCT n, pred_type, decision_id, action_index FROM good"

FIXED_RULE_REPORT_SQL = f"""WITH {LOGGED_CTES},
{_PROBS},
m AS (SELECT split, cost, p FROM lp
      WHERE action_index = CASE segment WHEN 'female' THEN 0 WHEN 'male' THEN 2 END),
totals AS (SELECT split, count(*) AS total_N FROM logged GROUP BY split)
SELECT 0 AS n, split AS pred_type, count(*) AS total_user, avg(cost * 3.0) AS avg_loss_ips, avg(cost) AS avg_loss_0,
       any_value(total_N) AS total_N, sum(cost * 3.0) / any_value(total_N) AS avg_loss_only_matched,
       count(*) / any_value(total_N) AS match_rate, sum(cost / p) / any_value(total_N) AS ips_logged
FROM m JOIN totals USING (split) GROUP BY split"""
