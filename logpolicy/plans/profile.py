"""Profiling jobs: outcome and level counts, price statistics, propensities, denominators, costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpolicy.functions.numbers import plain_double
from logpolicy.functions.tokens import categorical_token, numeric_token
from logpolicy.operators.candidates import action_to_index, logged_decisions, outcome_to_cost
from logpolicy.operators.prepare import exclude_actions, split_roles
from logpolicy.operators.profile import action_stats, feature_levels, group_counts, level_counts
from logpolicy.operators.propensity import empirical_propensity
from logpolicy.plans.common import (HOLDOUT_CTES, LOGGED_CTES, TRAIN_CTES, holdout_clean, holdout_joined,
                                    in_set, training_clean, training_current)
from logpolicy.spec import DEFAULT_SPEC


def outcome_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current decisions per raw outcome text, before any fill."""
    return group_counts(training_current(spark, root), ["outcome"])


def action_outcome_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current decisions per raw action and outcome, after only the outcome fill."""
    cur = training_current(spark, root).fillna({"outcome": "0"})
    return group_counts(cur, ["action", "outcome"])


def holdout_outcome_counts(spark: SparkSession, root: str) -> DataFrame:
    """Labelled held-out decisions per raw outcome text, before any fill."""
    return group_counts(holdout_joined(spark, root), ["outcome"])


def _totals(current: DataFrame, split: str) -> DataFrame:
    seg = F.col("segment").isin(list(DEFAULT_SPEC.segment_fill))
    return current.agg(
        F.count(F.lit(1)).alias("current"),
        F.count(F.when(seg, 1)).alias("cleaned"),
        F.count(F.when(seg & in_set(), 1)).alias("logged"),
    ).select(F.lit(split).alias("split"), "current", "cleaned", "logged")


def decision_totals(spark: SparkSession, root: str) -> DataFrame:
    """Current, cleaned and action-set decisions per split: the denominators of every estimate.

    Each split is one global aggregation with conditional counts over its
    current log (a single pass; only one row per task is shuffled).
    """
    from logpolicy.operators.prepare import current_rows
    from logpolicy.sources.tables import read_table
    hold_cur = current_rows(read_table(spark, root, "holdout_log"))
    joined = holdout_joined(spark, root)
    test = (hold_cur.agg(F.count(F.lit(1)).alias("current"))
            .select(F.lit("test").alias("split"), "current",
                    _totals(joined, "test").select("cleaned").scalar().alias("cleaned"),
                    _totals(joined, "test").select("logged").scalar().alias("logged")))
    return _totals(training_current(spark, root), "train").unionByName(test)


def ticket_level_counts(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned decisions per action and booking reference."""
    return level_counts(training_clean(spark, root), "ticket")


def slot_level_counts_by_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned decisions per action, whole slot text and outcome."""
    return level_counts(training_clean(spark, root), "slot", by_outcome=True)


def action_price_stats(spark: SparkSession, root: str) -> DataFrame:
    """Rows and price mean, min and max per action text."""
    return action_stats(training_clean(spark, root), "price")


def action_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Share of cleaned training decisions per action text."""
    return empirical_propensity(training_clean(spark, root), ["action"])


def action_channel_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Joint share of cleaned training decisions per action and channel."""
    return empirical_propensity(training_clean(spark, root), ["action", "channel"])


def holdout_action_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Share of labelled held-out decisions per action text."""
    return empirical_propensity(holdout_clean(spark, root), ["action"])


def propensity_excluding_actions(spark: SparkSession, root: str, excluded: tuple[str, ...] = ("3",)) -> DataFrame:
    """Propensities after removing decisions that took an excluded action."""
    return empirical_propensity(exclude_actions(training_clean(spark, root), excluded), ["action"])


def segment_costs(clean: DataFrame) -> DataFrame:
    cost = outcome_to_cost(F.col("outcome"))
    return (clean.filter(in_set()).groupBy("segment", "action")
            .agg(F.count(F.lit(1)).alias("decisions"), F.count(F.when(cost == -1, 1)).alias("successes"),
                 F.avg(cost).alias("mean_cost")))


def segment_action_costs(spark: SparkSession, root: str) -> DataFrame:
    """Mean logged cost per segment and action."""
    return segment_costs(training_clean(spark, root))


def best_actions(costs: DataFrame) -> DataFrame:
    """Per segment, the action of lowest mean cost; ties go to the lowest action."""
    best = F.min_by(F.struct("action", "decisions", "mean_cost"), F.struct("mean_cost", "action")).alias("b")
    return costs.groupBy("segment").agg(best).select("segment", "b.action", "b.decisions", "b.mean_cost")


def best_action_per_segment(spark: SparkSession, root: str) -> DataFrame:
    """The planted rule: the cheapest logged action of each segment."""
    return best_actions(segment_costs(training_clean(spark, root)))


def logged_costs(spark: SparkSession, root: str) -> DataFrame:
    """Logged position and cost of every decision with an action of the set, both splits."""
    train = logged_decisions(training_clean(spark, root)).withColumn("split", F.lit("train"))
    test = logged_decisions(holdout_clean(spark, root)).withColumn("split", F.lit("test"))
    return train.unionByName(test).select("split", "decision_id", "action_index", "cost")


def logged_decision_costs(spark: SparkSession, root: str) -> DataFrame:
    """The side that evaluation matches predictions against."""
    return logged_costs(spark, root)


def logging_policy_cost(spark: SparkSession, root: str) -> DataFrame:
    """Mean cost the logging policy achieved per split."""
    return (logged_costs(spark, root).groupBy("split")
            .agg(F.count(F.lit(1)).alias("decisions"), F.count(F.when(F.col("cost") == -1, 1)).alias("successes"),
                 F.avg("cost").alias("mean_cost")))


def shared_context_view(spark: SparkSession, root: str) -> DataFrame:
    """The shared-context role of each cleaned decision."""
    return split_roles(training_clean(spark, root))[0]


def action_feature_view(spark: SparkSession, root: str) -> DataFrame:
    """The action-feature role of each cleaned decision."""
    return split_roles(training_clean(spark, root))[1].select("decision_id", "action", "ticket", "price", "slot", "channel")


def categorical_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Categorical features as ``name_value`` tokens."""
    cols = ["segment", "ticket", "slot", "channel"]
    return training_clean(spark, root).select("decision_id", *[categorical_token(c, F.col(c)).alias(f"{c}_token") for c in cols])


def numeric_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Numeric features as ``name:value`` tokens."""
    cols = ["balance", "size_a", "size_b", "price"]
    return training_clean(spark, root).select(
        "decision_id", *[numeric_token(c, F.col(c), c in DEFAULT_SPEC.whole_numbers).alias(f"{c}_token") for c in cols])


def feature_level_profile(spark: SparkSession, root: str) -> DataFrame:
    """Levels, concentration and held-out coverage of every feature, to judge which are worth encoding."""
    return feature_levels(training_clean(spark, root), holdout_clean(spark, root))


OUTCOME_COUNTS_SQL = f"WITH {TRAIN_CTES}\nSELECT outcome, count(*) AS decisions FROM cur GROUP BY outcome"

ACTION_OUTCOME_COUNTS_SQL = (f"WITH {TRAIN_CTES}\nSELECT action, coalesce(outcome, '0') AS outcome, count(*) AS decisions "
                             "FROM cur GROUP BY ALL")

HOLDOUT_OUTCOME_COUNTS_SQL = f"WITH {HOLDOUT_CTES}\nSELECT outcome, count(*) AS decisions FROM hjoin GROUP BY outcome"

DECISION_TOTALS_SQL = f"""WITH {TRAIN_CTES},
{HOLDOUT_CTES}
SELECT 'train' AS split, (SELECT count(DISTINCT decision_id) FROM decision_log) AS current,
       (SELECT count(*) FROM clean) AS cleaned, (SELECT count(*) FROM clean WHERE action IN ('1','2','3')) AS logged
UNION ALL
SELECT 'test', (SELECT count(DISTINCT decision_id) FROM holdout_log), (SELECT count(*) FROM hclean),
       (SELECT count(*) FROM hclean WHERE action IN ('1','2','3'))"""

TICKET_LEVEL_COUNTS_SQL = f"WITH {TRAIN_CTES}\nSELECT action, ticket, count(*) AS decisions FROM clean GROUP BY ALL"

SLOT_LEVEL_COUNTS_BY_OUTCOME_SQL = (f"WITH {TRAIN_CTES}\nSELECT action, slot, outcome, count(*) AS decisions "
                                    "FROM clean GROUP BY ALL")

ACTION_PRICE_STATS_SQL = (f"WITH {TRAIN_CTES}\nSELECT action, count(*) AS decisions, avg(price) AS price_avg, "
                          "min(price) AS price_min, max(price) AS price_max FROM clean GROUP BY action")


def _prop_sql(ctes: str, source: str, keys: str, where: str = "") -> str:
    return (f"WITH {ctes},\nbase AS (SELECT * FROM {source} {where})\n"
            f"SELECT {keys}, count(*) AS count, (SELECT count(*) FROM base) AS total_N, "
            f"count(*) / (SELECT count(*) FROM base) AS prob FROM base GROUP BY {keys}")


ACTION_PROPENSITY_SQL = _prop_sql(TRAIN_CTES, "clean", "action")
ACTION_CHANNEL_PROPENSITY_SQL = _prop_sql(TRAIN_CTES, "clean", "action, channel")
HOLDOUT_ACTION_PROPENSITY_SQL = _prop_sql(HOLDOUT_CTES, "hclean", "action")
PROPENSITY_EXCLUDING_ACTIONS_SQL = _prop_sql(TRAIN_CTES, "clean", "action", "WHERE action <> '3'")

SEGMENT_ACTION_COSTS_SQL = f"""WITH {TRAIN_CTES}
SELECT segment, action, count(*) AS decisions, count(*) FILTER (WHERE outcome <> '0') AS successes,
       avg(CASE WHEN outcome = '0' THEN 1 ELSE -1 END) AS mean_cost
FROM clean WHERE action IN ('1', '2', '3') GROUP BY ALL"""

BEST_ACTION_PER_SEGMENT_SQL = f"""WITH {TRAIN_CTES},
sc AS (SELECT segment, action, count(*) AS decisions, avg(CASE WHEN outcome = '0' THEN 1 ELSE -1 END) AS mean_cost
       FROM clean WHERE action IN ('1', '2', '3') GROUP BY ALL)
SELECT segment, action, decisions, mean_cost FROM (
  SELECT *, row_number() OVER (PARTITION BY segment ORDER BY mean_cost, action) AS rn FROM sc) WHERE rn = 1"""

LOGGED_DECISION_COSTS_SQL = f"WITH {LOGGED_CTES}\nSELECT split, decision_id, action_index, cost FROM logged"

LOGGING_POLICY_COST_SQL = f"""WITH {LOGGED_CTES}
SELECT split, count(*) AS decisions, count(*) FILTER (WHERE cost = -1) AS successes, avg(cost) AS mean_cost
FROM logged GROUP BY split"""

SHARED_CONTEXT_VIEW_SQL = f"WITH {TRAIN_CTES}\nSELECT decision_id, segment, balance, size_a, size_b FROM clean"

ACTION_FEATURE_VIEW_SQL = f"WITH {TRAIN_CTES}\nSELECT decision_id, action, ticket, price, slot, channel FROM clean"


def _sql_cat(name: str) -> str:
    return (f"coalesce('{name}_' || regexp_replace(replace({name}, ' ', ''), '[:|\\t\\n]', '_', 'g'), '') "
            f"AS {name}_token")


CATEGORICAL_TOKENS_SQL = (f"WITH {TRAIN_CTES}\nSELECT decision_id, "
                          + ", ".join(_sql_cat(c) for c in ["segment", "ticket", "slot", "channel"]) + " FROM clean")

NUMERIC_TOKENS_SQL = f"""WITH {TRAIN_CTES}
SELECT decision_id, coalesce('balance:' || CAST(balance AS VARCHAR), '') AS balance_token,
       coalesce('size_a:' || CAST(size_a AS VARCHAR), '') AS size_a_token,
       coalesce('size_b:' || CAST(size_b AS VARCHAR), '') AS size_b_token,
       coalesce('price:' || CAST(price AS VARCHAR), '') AS price_token
FROM clean"""


def _sql_levels(source: str, train: int) -> str:
    cats = [f"SELECT '{c}' AS feature, {_sql_cat(c).rsplit(' AS ', 1)[0]} AS level, {train} AS train FROM {source}"
            for c in ("segment", "ticket", "slot", "channel")]
    nums = [f"SELECT '{c}', CAST({c} + 0.0 AS VARCHAR), {train} FROM {source} WHERE {c} IS NOT NULL" for c in ("balance", "size_a", "size_b", "price")]
    return " UNION ALL ".join(cats + nums)


FEATURE_LEVEL_PROFILE_SQL = f"""WITH {TRAIN_CTES},
{HOLDOUT_CTES},
l AS ({_sql_levels("clean", 1)} UNION ALL {_sql_levels("hclean", 0)}),
c AS (SELECT feature, level, sum(train) AS train, sum(1 - train) AS test FROM l GROUP BY ALL)
SELECT feature, sum(train) AS train_filled, count(*) FILTER (WHERE train > 0) AS levels, count(*) FILTER (WHERE train = 1) AS single_levels,
       max(train) AS top_decisions, sum(test) AS test_filled, coalesce(sum(test) FILTER (WHERE train = 0), 0) AS unseen_decisions
FROM c GROUP BY feature"""
