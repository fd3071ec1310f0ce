"""Encoding jobs: candidate tables, rendered lines and ADF example folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpolicy.operators.candidates import CANDIDATE_COLUMNS, action_statistics, expand_candidates
from logpolicy.operators.examples import candidate_labels, candidate_lines, log_to_adf, order_examples, shared_line
from logpolicy.operators.profile import preview
from logpolicy.plans.common import HOLDOUT_CTES, TRAIN_CTES, holdout_clean, training_clean
from logpolicy.session import job_dir
from logpolicy.sources.adf import read_adf, read_adf_records, write_adf


def candidate_rows(spark: SparkSession, root: str) -> DataFrame:
    """K candidate rows per cleaned training decision; the logged row keeps its observed features."""
    return expand_candidates(training_clean(spark, root))


def symmetric_candidate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Candidate rows for learning: every candidate carries only its action's mean price."""
    return expand_candidates(training_clean(spark, root), symmetric=True)


def holdout_candidate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Candidate rows of the labelled holdout with training propensities and mean prices."""
    stats = action_statistics(training_clean(spark, root))
    return expand_candidates(holdout_clean(spark, root), stats, symmetric=True)


def preview_candidates(spark: SparkSession, root: str, n: int = 12) -> DataFrame:
    """The first candidate rows in id and position order."""
    return preview(candidate_rows(spark, root), ["decision_id", "action_index", "action", "action_chosen", "cost"],
                   n, ["decision_id", "action_index"])


def shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """The header line of every training example."""
    return training_clean(spark, root).select("decision_id", shared_line().alias("line"))


def bandit_labels(spark: SparkSession, root: str) -> DataFrame:
    """The label ``action:cost:prob`` of every candidate, empty unless logged."""
    return candidate_labels(training_clean(spark, root))


def action_lines(spark: SparkSession, root: str) -> DataFrame:
    """The rendered line of every candidate."""
    return candidate_lines(training_clean(spark, root))


def write_examples(spark: SparkSession, examples: DataFrame, job: str) -> tuple[str, DataFrame]:
    """Write examples in id order to a fresh text folder and read the folder back."""
    path = f"{job_dir(spark, job)}/examples"
    write_adf(order_examples(examples), path)
    return path, read_adf_records(spark, path)


def prepare_training_examples(spark: SparkSession, root: str) -> DataFrame:
    """The preparation job: training log to an ADF text folder, one example per decision."""
    return write_examples(spark, log_to_adf(training_clean(spark, root)), "prepare_training_examples")[1]


def prepare_holdout_examples(spark: SparkSession, root: str) -> DataFrame:
    """Labelled holdout to ADF text, with statistics recomputed on the holdout."""
    return write_examples(spark, log_to_adf(holdout_clean(spark, root)), "prepare_holdout_examples")[1]


def holdout_examples_with_training_stats(spark: SparkSession, root: str) -> DataFrame:
    """Labelled holdout to ADF text with training propensities and mean prices."""
    stats = action_statistics(training_clean(spark, root))
    return log_to_adf(holdout_clean(spark, root), stats=stats)


def training_examples_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Written training examples read back into candidate form."""
    path, _ = write_examples(spark, log_to_adf(training_clean(spark, root)), "training_examples_round_trip")
    return read_adf(spark, path).select("decision_id", "action_index", "action_chosen", "cost", "prob", "s", "a", "i")


# --- reference SQL (DuckDB) -------------------------------------------------

def _cat(name: str) -> str:
    return f"coalesce('{name}_' || regexp_replace(replace({name}, ' ', ''), '[:|\\t\\n]', '_', 'g'), '')"


def _num(name: str, expr: str | None = None) -> str:
    return f"coalesce('{name}:' || CAST({expr or name} AS VARCHAR), '')"


_SHARED = (f"'shared ' || CAST(decision_id AS VARCHAR) || '|s ' || {_cat('segment')} || ' ' || {_num('balance')} || ' ' "
           f"|| {_num('size_a')} || ' ' || {_num('size_b')} || ' '")


def _stats(source: str) -> str:
    return f"""stats AS (
  SELECT a.action, a.pos, count(c.decision_id) / (SELECT count(*) FROM {source}) AS prob,
         CAST(sum(CAST(CAST(c.price AS VARCHAR) AS DECIMAL(38,18))) AS DOUBLE) / count(c.price) AS mean
  FROM (VALUES ('1', 0), ('2', 1), ('3', 2)) AS a(action, pos) LEFT JOIN {source} c ON c.action = a.action
  GROUP BY a.action, a.pos)"""


def _lines(source: str, stats_source: str) -> str:
    return f"""{_stats(stats_source)},
cand AS (SELECT c.*, s.action AS cand, s.pos, CASE WHEN s.prob > 0 THEN s.prob END AS prob, s.mean
         FROM {source} c CROSS JOIN stats s),
lines AS (
  SELECT decision_id, pos AS action_index,
         CASE WHEN action = cand THEN cand || ':' || CASE WHEN outcome = '0' THEN '1' ELSE '-1' END || ':'
                  || coalesce(CAST(prob AS VARCHAR), '') ELSE '' END AS label,
         CASE WHEN action = cand THEN cand || ':' || CASE WHEN outcome = '0' THEN '1' ELSE '-1' END || ':'
                  || coalesce(CAST(prob AS VARCHAR), '') || ' |a ' || {_cat('ticket')} || ' ' || {_cat('slot')} || ' '
                  || {_cat('channel')} || ' ' || {_num('price')} || ' |i ' || cand || ' '
              ELSE '|a ' || {_num('price', 'mean')} || ' |i ' || cand || ' ' END AS line
  FROM cand)"""


def _examples(source: str, stats_source: str, ctes: str) -> str:
    return f"""WITH {ctes},
{_lines(source, stats_source)},
sh AS (SELECT decision_id, {_SHARED} AS shared FROM {source}),
body AS (SELECT decision_id, string_agg(line, chr(10) ORDER BY action_index) AS body FROM lines GROUP BY decision_id)
SELECT decision_id, shared || chr(10) || body || chr(10) AS value FROM sh JOIN body USING (decision_id)"""


SHARED_LINES_SQL = f"WITH {TRAIN_CTES}\nSELECT decision_id, {_SHARED} AS line FROM clean"
BANDIT_LABELS_SQL = f"WITH {TRAIN_CTES},\n{_lines('clean', 'clean')}\nSELECT decision_id, action_index, label FROM lines"
ACTION_LINES_SQL = f"WITH {TRAIN_CTES},\n{_lines('clean', 'clean')}\nSELECT decision_id, action_index, line FROM lines"
PREPARE_TRAINING_EXAMPLES_SQL = _examples("clean", "clean", TRAIN_CTES)
PREPARE_HOLDOUT_EXAMPLES_SQL = _examples("hclean", "hclean", HOLDOUT_CTES)
HOLDOUT_EXAMPLES_WITH_TRAINING_STATS_SQL = _examples("hclean", "clean", TRAIN_CTES + ",\n" + HOLDOUT_CTES)


def _cands(source: str, stats_source: str, ctes: str, symmetric: bool) -> str:
    obs = ("[{'name': 'ticket_' || regexp_replace(replace(ticket, ' ', ''), '[:|\\t\\n]', '_', 'g'), 'value': 1.0},"
           " {'name': 'slot_' || regexp_replace(replace(slot, ' ', ''), '[:|\\t\\n]', '_', 'g'), 'value': 1.0},"
           " {'name': 'channel_' || regexp_replace(replace(channel, ' ', ''), '[:|\\t\\n]', '_', 'g'), 'value': 1.0}]"
           " || CASE WHEN price IS NULL THEN [] ELSE [{'name': 'price', 'value': price}] END")
    fallback = "CASE WHEN mean IS NULL THEN [] ELSE [{'name': 'price', 'value': mean}] END"
    a = fallback if symmetric else f"CASE WHEN action = cand THEN {obs} ELSE {fallback} END"
    return f"""WITH {ctes},
{_stats(stats_source)},
cand AS (SELECT c.*, s.action AS cand, s.pos, CASE WHEN s.prob > 0 THEN s.prob END AS sprob, s.mean
         FROM {source} c CROSS JOIN stats s)
SELECT decision_id, pos AS action_index, cand AS action, action AS logged_action,
       CASE WHEN action = cand THEN 1 ELSE 0 END AS action_chosen,
       CASE WHEN action = cand THEN CASE WHEN outcome = '0' THEN 1.0 ELSE -1.0 END END AS cost,
       CASE WHEN action = cand THEN sprob END AS prob,
       [{{'name': 'segment_' || regexp_replace(replace(segment, ' ', ''), '[:|\\t\\n]', '_', 'g'), 'value': 1.0}}]
         || CASE WHEN balance IS NULL THEN [] ELSE [{{'name': 'balance', 'value': balance}}] END
         || CASE WHEN size_a IS NULL THEN [] ELSE [{{'name': 'size_a', 'value': CAST(size_a AS DOUBLE)}}] END
         || CASE WHEN size_b IS NULL THEN [] ELSE [{{'name': 'size_b', 'value': CAST(size_b AS DOUBLE)}}] END AS s,
       {a} AS a,
       [{{'name': cand, 'value': 1.0}}] AS i
FROM cand"""


CANDIDATE_ROWS_SQL = _cands("clean", "clean", TRAIN_CTES, False)
SYMMETRIC_CANDIDATE_ROWS_SQL = _cands("clean", "clean", TRAIN_CTES, True)
HOLDOUT_CANDIDATE_ROWS_SQL = _cands("hclean", "clean", TRAIN_CTES + ",\n" + HOLDOUT_CTES, True)
PREVIEW_CANDIDATES_SQL = (f"SELECT decision_id, action_index, action, action_chosen, cost FROM ({CANDIDATE_ROWS_SQL}) "
                          "ORDER BY decision_id, action_index LIMIT 12")
TRAINING_EXAMPLES_ROUND_TRIP_SQL = (f"SELECT decision_id, action_index, action_chosen, cost, prob, s, a, i "
                                    f"FROM ({CANDIDATE_ROWS_SQL})")
