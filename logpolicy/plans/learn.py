"""Learning jobs: feature limits, crosses and hashes; the table and linear learners; sweeps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logpolicy.operators.candidates import action_statistics, action_to_index, expand_candidates, outcome_to_cost
from logpolicy.operators.evaluate import REPORT_COLUMNS, mark_best, parse_predictions
from logpolicy.operators.export import clean_lines, example_decisions, example_records
from logpolicy.operators.features import feature_rows, hashed_rows, limit_features
from logpolicy.operators.learn import (KEY, LIMITS, candidate_costs, dr_costs, id_blocks,
                                       progressive_table_predictions, released_actions, score_table_policy, table_cost_model,
                                       table_policy, table_policy_from_labels)
from logpolicy.operators.linear import LinearPolicies, fit_policies, log_sums
from logpolicy.operators.prepare import union_segments
from logpolicy.plans.common import HOLDOUT_CTES, TRAIN_CTES, holdout_clean, training_clean, write_table
from logpolicy.plans.examples import SYMMETRIC_CANDIDATE_ROWS_SQL
from logpolicy.plans.evaluate import evaluate_runs, logged_side_of, logged_split, report_both_ways
from logpolicy.session import job_dir
from logpolicy.sources.policy_store import policy_store
from logpolicy.sources.predictions import read_predictions, write_predictions
from logpolicy.sources.tables import read_table


def limited_features(spark: SparkSession, root: str) -> DataFrame:
    """Symmetric candidate namespaces capped at the first n features, for n = 1 to 5."""
    cands = expand_candidates(training_clean(spark, root), symmetric=True)
    n = F.explode(F.array(*[F.lit(x) for x in LIMITS])).alias("n")
    rows = cands.select(n, "decision_id", "action_index", "s", "a", "i")
    return rows.select("n", "decision_id", "action_index",
                       *[F.expr(f"slice({ns}, 1, n)").alias(ns) for ns in ("s", "a", "i")])


def _symmetric(spark: SparkSession, root: str, n: int) -> DataFrame:
    return limit_features(expand_candidates(training_clean(spark, root), symmetric=True), n)


def crossed_features(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """Plain and crossed features of every candidate at limit 2, one row per feature."""
    return feature_rows(_symmetric(spark, root, n))


def hashed_features(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """Crossed features at limit 2 hashed into 2^18 slots, one row per candidate and slot."""
    return hashed_rows(_symmetric(spark, root, n))


def table_cost_model_by_limit(spark: SparkSession, root: str) -> DataFrame:
    """Mean logged cost per limit, context key and action."""
    return table_cost_model(training_clean(spark, root)).select("n", *KEY, "action", "decisions", "c_hat")


def _dr(spark: SparkSession, root: str) -> DataFrame:
    clean = training_clean(spark, root)
    return dr_costs(candidate_costs(clean), table_cost_model(clean))


def dr_costs_by_limit(spark: SparkSession, root: str) -> DataFrame:
    """Doubly robust cost of every training candidate at every limit."""
    return _dr(spark, root).select("n", "decision_id", "action_index", "c_hat", "dr")


def fit_table_policy(spark: SparkSession, root: str) -> DataFrame:
    return table_policy(training_clean(spark, root))


def save_table_policies(policy: DataFrame, path: str) -> str:
    """Save the policies of all limits, one folder per limit, with their settings."""
    settings = {"learner": "table", "limits": list(LIMITS), "key": {str(n): ["segment"] + (["size_a"] if n >= 3 else [])
                                                                  + (["size_b"] if n >= 4 else []) for n in LIMITS},
                "actions": ["1", "2", "3"]}
    policy_store(path).save(policy, settings, partition_by="n")
    return path


def load_table_policies(spark: SparkSession, path: str) -> DataFrame:
    table, _ = policy_store(path).load(spark)
    return table.select("n", *KEY, "action", "candidates", "score")


def table_policy_saved(spark: SparkSession, root: str) -> DataFrame:
    """Fit the table policy of every limit, save each with its settings, and return the reloaded policies."""
    policy = write_table(fit_table_policy(spark, root), f"{job_dir(spark, 'table_policy')}/fitted")
    return load_table_policies(spark, save_table_policies(policy, job_dir(spark, "table_policy_store")))


def _score_sets(train: DataFrame, hold: DataFrame, policy: DataFrame) -> DataFrame:
    tat = score_table_policy(train, policy).withColumn("pred_type", F.lit("train_as_test"))
    test = score_table_policy(hold, policy).withColumn("pred_type", F.lit("test"))
    return tat.unionByName(test).select("n", "pred_type", "decision_id", "action_index")


def score_table_policies(spark: SparkSession, root: str) -> DataFrame:
    """``train_as_test`` and ``test`` predictions of the reloaded table policy of every limit."""
    policy = table_policy_saved(spark, root)
    return _score_sets(training_clean(spark, root), holdout_clean(spark, root), policy)


def replay_report(preds: DataFrame) -> DataFrame:
    """The loss of replayed examples per limit and file; files without a usable label have no row.

    ``preds`` has a row for each limit and example: ``n, source_file, action_index, logged, cost, prob``.
    """
    matched = F.col("logged") == F.col("action_index")
    return (preds.groupBy("n", "source_file").agg(
        F.count(F.lit(1)).alias("examples"), F.count("logged").alias("total_N"), F.count(F.when(matched, 1)).alias("total_user"),
        F.avg("cost").alias("logging_cost"), F.avg(F.when(matched, F.col("cost"))).alias("avg_loss_0"),
        F.coalesce(F.sum(F.when(matched, F.col("cost") / F.col("prob"))), F.lit(0.0)).alias("total"))
        .where("total_N > 0").withColumn("ips_logged", F.col("total") / F.col("total_N")).drop("total"))


def replay_exported_examples(spark: SparkSession, root: str) -> DataFrame:
    """Score exported example text with the policies learned on the training log, and report the loss per file."""
    policy = table_policy_saved(spark, root)
    examples = example_decisions(example_records(clean_lines(read_table(spark, root, "adf_export"))))
    preds = score_table_policy(examples, policy, keep=("source_file", "first_line", "logged", "cost", "prob"), within=1e-9)
    return replay_report(write_table(preds, f"{job_dir(spark, 'replay_exported_examples')}/predictions"))


def learn_from_exported_examples(spark: SparkSession, root: str) -> DataFrame:
    """Learn a table policy of each limit from exported example text alone, and report how it does on the labelled holdout."""
    out = job_dir(spark, "learn_from_exported_examples")
    examples = write_table(example_decisions(example_records(clean_lines(read_table(spark, root, "adf_export")))), f"{out}/examples")
    policy = load_table_policies(spark, save_table_policies(table_policy_from_labels(examples), f"{out}/policies"))
    hold = write_table(holdout_clean(spark, root), f"{out}/holdout")
    preds = score_table_policy(hold, policy, within=1e-9).withColumn("pred_type", F.lit("test"))
    write_predictions(preds, f"{out}/runs")
    report = evaluate_runs(parse_predictions(read_predictions(spark, f"{out}/runs")), logged_split(hold, "test"), "logged")
    return report.withColumn("examples", examples.agg(F.count("logged")).scalar()).select("n", "examples", *REPORT_COLUMNS[2:])


def release_best_policy(spark: SparkSession, root: str) -> DataFrame:
    """Take the feature limit that did best on held-out decisions, learn its policy from both logs, and give one action per context.

    Without a best limit, that is without a matched held-out decision, nothing is released.
    """
    out = job_dir(spark, "release_best_policy")
    best = [r.n for r in sweep_table_policies(spark, root).where("best").select("n").collect()]  # one row at most
    columns = ["outcome", "action", *KEY]
    log = write_table(union_segments(*[df.select(columns) for df in (training_clean(spark, root), holdout_clean(spark, root))]), f"{out}/log")
    n = best[0] if best else LIMITS[0]
    policy = load_table_policies(spark, save_table_policies(table_policy(log, (n,)), f"{out}/policy"))
    return released_actions(log, policy, n).where(F.lit(bool(best)))


def progressive_table(spark: SparkSession, root: str) -> DataFrame:
    """Progressive ``train`` predictions of the table learner, 10 id blocks, every limit."""
    return progressive_table_predictions(training_clean(spark, root))


def sweep_table_policies(spark: SparkSession, root: str) -> DataFrame:
    """Fit, predict three sets and report fifteen runs of the table learner; mark the best limit."""
    out = job_dir(spark, "sweep_table_policies")
    columns = ["decision_id", "outcome", "action", *KEY, "logged_at"]
    train = write_table(training_clean(spark, root).select(*columns), f"{out}/train_clean")
    hold = write_table(holdout_clean(spark, root).select(*columns), f"{out}/holdout_clean")
    policy = write_table(table_policy(train), f"{out}/fitted")
    policy = load_table_policies(spark, save_table_policies(policy, f"{out}/policies"))
    preds = _score_sets(train, hold, policy).unionByName(
        progressive_table_predictions(train).select("n", "pred_type", "decision_id", "action_index"))
    write_predictions(preds, f"{out}/runs")
    runs = parse_predictions(read_predictions(spark, f"{out}/runs"))
    report = mark_best(write_table(evaluate_runs(runs, logged_side_of(train, hold, False)), f"{out}/report_runs"))
    return write_table(report.select(*REPORT_COLUMNS, "best"), f"{out}/report")


# --- the linear learner ------------------------------------------------------

LINEAR_LIMIT = 2
BLOCKS = 10
LEARNED_COLUMNS = ["decision_id", "outcome", "action", "segment", "balance", "size_a", "size_b", "price", "logged_at"]


def _blocked_log(spark: SparkSession, root: str, out: str) -> DataFrame:
    """The cleaned training log cut into blocks by id, written once for fits and predictions."""
    return write_table(id_blocks(training_clean(spark, root).select(*LEARNED_COLUMNS), BLOCKS), f"{out}/train")


def train_linear_policy(spark: SparkSession, root: str, n: int = LINEAR_LIMIT) -> DataFrame:
    """Fit the doubly robust linear policy, save it, reload it and pick an action for each held-out decision."""
    out = job_dir(spark, "train_linear_policy")
    train = write_table(training_clean(spark, root).select(*LEARNED_COLUMNS), f"{out}/train")
    fit_policies(log_sums(train), (n,)).save(spark, f"{out}/policy")
    return LinearPolicies.load(spark, f"{out}/policy").predict(holdout_clean(spark, root)).select("decision_id", "action_index")


def progressive_linear_predictions(spark: SparkSession, root: str, n: int = LINEAR_LIMIT) -> DataFrame:
    """Progressive ``train`` predictions of the linear learner: each block is scored by a policy fitted on the blocks before it."""
    train = _blocked_log(spark, root, job_dir(spark, "progressive_linear"))
    preds = fit_policies(log_sums(train, blocks=BLOCKS), (n,)).predict(train, ("block",), progressive=True)
    return preds.select("n", F.lit("train").alias("pred_type"), "decision_id", "block", "action_index")


def progressive_quality(preds: DataFrame, stats: Column) -> DataFrame:
    """Per block, the mean logged cost and the inverse-propensity cost of the predictions.

    ``preds`` has ``block, action, outcome, action_index``; ``stats`` are the log's ``action_statistics``. Both costs are
    null in a block without a logged action of the set.
    """
    logged = action_to_index(F.col("action"))
    cost = F.when(logged.isNotNull(), outcome_to_cost(F.col("outcome")))
    matched = F.when(logged == F.col("action_index"), cost / F.get(stats, logged)["prob"])
    return (preds.groupBy("block").agg(F.count("*").alias("decisions"), F.count(cost).alias("total_N"), F.count(matched).alias("total_user"),
                                       F.avg(cost).alias("logging_cost"), F.sum(matched).alias("total"))
            .withColumn("policy_cost", F.try_divide(F.coalesce("total", F.lit(0.0)), F.col("total_N"))).drop("total"))


def progressive_linear_quality(spark: SparkSession, root: str, n: int = LINEAR_LIMIT) -> DataFrame:
    """Block by block, whether the linear learner beats the logging policy when it has seen only the blocks before."""
    out = job_dir(spark, "progressive_linear_quality")
    train = _blocked_log(spark, root, out)
    policies = fit_policies(log_sums(train, blocks=BLOCKS), (n,))
    preds = write_table(policies.predict(train, ("block", "action", "outcome"), progressive=True), f"{out}/predictions")
    return progressive_quality(preds, action_statistics(train))


def linear_sweep_report(spark: SparkSession, root: str, limits: tuple[int, ...] = LIMITS) -> DataFrame:
    """The feature-limit experiment with the linear learner: three prediction sets per limit, reported and ranked.

    One pass over the log gives the sums that all limits and all blocks are fitted from.
    """
    out = job_dir(spark, "linear_sweep_report")
    train = _blocked_log(spark, root, out)
    hold = write_table(holdout_clean(spark, root).select(*LEARNED_COLUMNS), f"{out}/holdout")
    fit_policies(log_sums(train, blocks=BLOCKS), limits).save(spark, f"{out}/policies")
    policies = LinearPolicies.load(spark, f"{out}/policies")
    sets = {"train": policies.predict(train, progressive=True), "train_as_test": policies.predict(train), "test": policies.predict(hold)}
    write_predictions(union_segments(*[df.withColumn("pred_type", F.lit(name)) for name, df in sets.items()]), f"{out}/runs")
    runs = parse_predictions(read_predictions(spark, f"{out}/runs"))
    report = write_table(report_both_ways(runs, logged_side_of(train, hold)), f"{out}/report_runs")
    return write_table(mark_best(report).select(*REPORT_COLUMNS, "ips_logged", "best"), f"{out}/report")


def sweep_feature_limits(spark: SparkSession, root: str) -> DataFrame:
    """The linear learner's feature-limit report without the estimate by logged propensities."""
    return linear_sweep_report(spark, root).select(*REPORT_COLUMNS, "best")


# --- reference SQL (DuckDB) -------------------------------------------------


_KEYED = """limits AS (SELECT range AS n FROM range(1, 6)),
keyed AS (
  SELECT l.n, c.decision_id, c.segment, CASE WHEN l.n >= 3 THEN c.size_a END AS size_a,
         CASE WHEN l.n >= 4 THEN c.size_b END AS size_b, c.action, c.outcome,
         CASE WHEN c.outcome = '0' THEN 1 ELSE -1 END AS cost
  FROM clean c CROSS JOIN limits l),
model AS (
  SELECT n, segment, size_a, size_b, action, count(*) AS decisions, avg(cost) AS c_hat
  FROM keyed WHERE action IN ('1', '2', '3') GROUP BY ALL),
props AS (SELECT action, count(*) / (SELECT count(*) FROM clean) AS p FROM clean GROUP BY action),
acts AS (SELECT * FROM (VALUES ('1', 0), ('2', 1), ('3', 2)) AS t(cand, pos)),
dr AS (
  SELECT k.n, k.decision_id, a.pos AS action_index, a.cand AS action, k.segment, k.size_a, k.size_b,
         coalesce(m.c_hat, 0) AS c_hat,
         CASE WHEN k.action = a.cand THEN coalesce(m.c_hat, 0) + (k.cost - coalesce(m.c_hat, 0)) / p.p
              ELSE coalesce(m.c_hat, 0) END AS dr
  FROM keyed k CROSS JOIN acts a LEFT JOIN props p ON p.action = k.action
  LEFT JOIN model m ON m.n = k.n AND m.segment = k.segment AND m.size_a IS NOT DISTINCT FROM k.size_a
   AND m.size_b IS NOT DISTINCT FROM k.size_b AND m.action = a.cand),
policy AS (
  SELECT n, segment, size_a, size_b, action, count(*) AS candidates, avg(dr) AS score FROM dr GROUP BY ALL)"""

TABLE_COST_MODEL_BY_LIMIT_SQL = f"WITH {TRAIN_CTES},\n{_KEYED}\nSELECT * FROM model"
DR_COSTS_BY_LIMIT_SQL = f"WITH {TRAIN_CTES},\n{_KEYED}\nSELECT n, decision_id, action_index, c_hat, dr FROM dr"
TABLE_POLICY_SAVED_SQL = f"WITH {TRAIN_CTES},\n{_KEYED}\nSELECT * FROM policy"


def _score_sql(source: str, pred_type: str) -> str:
    return f"""SELECT l.n, '{pred_type}' AS pred_type, c.decision_id,
       arg_min(a.pos, (round(coalesce(p.score, 0), 12), a.pos)) AS action_index
FROM {source} c CROSS JOIN limits l CROSS JOIN acts a
LEFT JOIN policy p ON p.n = l.n AND p.segment = c.segment
 AND p.size_a IS NOT DISTINCT FROM (CASE WHEN l.n >= 3 THEN c.size_a END)
 AND p.size_b IS NOT DISTINCT FROM (CASE WHEN l.n >= 4 THEN c.size_b END) AND p.action = a.cand
GROUP BY l.n, c.decision_id"""


SCORE_TABLE_POLICIES_SQL = (f"WITH {TRAIN_CTES},\n{HOLDOUT_CTES},\n{_KEYED}\n{_score_sql('clean', 'train_as_test')}\n"
                            f"UNION ALL\n{_score_sql('hclean', 'test')}")

PROGRESSIVE_TABLE_SQL = f"""WITH {TRAIN_CTES},
{_KEYED},
ranked AS (SELECT decision_id, CAST(floor(10 * (row_number() OVER (ORDER BY decision_id) - 1)
                                   / (SELECT count(*) FROM clean)) AS INTEGER) AS block FROM clean),
kb AS (SELECT k.*, r.block FROM keyed k JOIN ranked r USING (decision_id)),
targets AS (SELECT DISTINCT n, block AS target, segment, size_a, size_b FROM kb),
hist AS (SELECT t.target, k.* FROM targets t JOIN kb k ON k.n = t.n AND k.block < t.target AND k.segment = t.segment
          AND k.size_a IS NOT DISTINCT FROM t.size_a AND k.size_b IS NOT DISTINCT FROM t.size_b),
hmodel AS (SELECT target, n, segment, size_a, size_b, action, avg(cost) AS c_hat FROM hist
           WHERE action IN ('1', '2', '3') GROUP BY ALL),
hdr AS (SELECT h.target, h.n, h.segment, h.size_a, h.size_b, a.cand,
               CASE WHEN h.action = a.cand THEN coalesce(m.c_hat, 0) + (h.cost - coalesce(m.c_hat, 0)) / p.p
                    ELSE coalesce(m.c_hat, 0) END AS dr
        FROM hist h CROSS JOIN acts a LEFT JOIN props p ON p.action = h.action
        LEFT JOIN hmodel m ON m.target = h.target AND m.n = h.n AND m.segment = h.segment
         AND m.size_a IS NOT DISTINCT FROM h.size_a AND m.size_b IS NOT DISTINCT FROM h.size_b AND m.action = a.cand),
hpolicy AS (SELECT target, n, segment, size_a, size_b, cand, avg(dr) AS score FROM hdr GROUP BY ALL)
SELECT k.n, 'train' AS pred_type, k.decision_id, k.block,
       arg_min(a.pos, (round(coalesce(p.score, 0), 12), a.pos)) AS action_index
FROM kb k CROSS JOIN acts a
LEFT JOIN hpolicy p ON p.target = k.block AND p.n = k.n AND p.segment = k.segment
 AND p.size_a IS NOT DISTINCT FROM k.size_a AND p.size_b IS NOT DISTINCT FROM k.size_b AND p.cand = a.cand
GROUP BY k.n, k.decision_id, k.block"""

LIMITED_FEATURES_SQL = f"""WITH sym AS ({SYMMETRIC_CANDIDATE_ROWS_SQL})
SELECT l.range AS n, decision_id, action_index, list_slice(s, 1, l.range) AS s, list_slice(a, 1, l.range) AS a,
       list_slice(i, 1, l.range) AS i
FROM sym CROSS JOIN range(1, 6) AS l"""

_FEATS = f"""sym AS ({SYMMETRIC_CANDIDATE_ROWS_SQL}),
f AS (
  SELECT decision_id, action_index, 's' AS ns, generate_subscripts(list_slice(s, 1, 2), 1) AS pos,
         unnest(list_slice(s, 1, 2)) AS ft FROM sym
  UNION ALL SELECT decision_id, action_index, 'a', generate_subscripts(list_slice(a, 1, 2), 1), unnest(list_slice(a, 1, 2)) FROM sym
  UNION ALL SELECT decision_id, action_index, 'i', generate_subscripts(list_slice(i, 1, 2), 1), unnest(list_slice(i, 1, 2)) FROM sym),
q AS (SELECT decision_id, action_index, ns, pos, ns || '^' || ft.name AS name, ft.value AS value FROM f),
allf AS (
  SELECT decision_id, action_index, name, value FROM q
  UNION ALL SELECT x.decision_id, x.action_index, x.name || '*' || y.name, x.value * y.value FROM q x JOIN q y
    USING (decision_id, action_index) WHERE (x.ns = 's' AND y.ns = 'i') OR (x.ns = 'a' AND y.ns = 'i')
      OR (x.ns = 's' AND y.ns = 's' AND x.pos <= y.pos) OR (x.ns = 'a' AND y.ns = 'a' AND x.pos <= y.pos)
  UNION ALL SELECT x.decision_id, x.action_index, x.name || '*' || y.name || '*' || z.name, x.value * y.value * z.value
    FROM q x JOIN q y USING (decision_id, action_index) JOIN q z USING (decision_id, action_index)
    WHERE x.ns = 's' AND y.ns = 'a' AND z.ns = 'i')"""

CROSSED_FEATURES_SQL = f"WITH {_FEATS}\nSELECT decision_id, action_index, name AS feature, sum(value) AS value FROM allf GROUP BY ALL"

HASHED_FEATURES_SQL = (f"WITH {_FEATS}\n"
                       "SELECT decision_id, action_index, CAST(CAST(('0x' || substr(md5(name), 1, 8)) AS BIGINT) % 262144 AS INTEGER) AS index, "
                       "sum(value) AS value FROM allf GROUP BY ALL")
