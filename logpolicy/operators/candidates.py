"""Candidate expansion: one row per decision and candidate action.

Per-action statistics (logging propensity and mean action price) are K
numbers.  They are computed by one global aggregation and enter every row as
a scalar subquery, so expanding a decision into its K candidates is a
projection over the log: no join, no shuffle, and the log keeps its
partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpolicy.functions.tokens import FEATURE_TYPE, categorical_name, feature
from logpolicy.spec import DEFAULT_SPEC, LogSpec

CANDIDATE_COLUMNS = ["decision_id", "action_index", "action", "logged_action", "action_chosen", "cost", "prob", "s", "a", "i"]


def action_statistics(clean: DataFrame, spec: LogSpec = DEFAULT_SPEC, price_col: str | None = None) -> Column:
    """Per action of the set: ``struct(prob, mean, prob_text, other_line)`` in an array, as a scalar subquery.

    ``prob`` is the action's share of all rows (null when the action never
    occurs) and ``mean`` its mean price, nulls ignored.  Prices of up to ten
    whole digits are summed exactly (decimal) and divided by the count once, so
    the mean does not depend on partitioning or summation order and every run
    prints the same text.  Larger prices are added as doubles.
    ``prob_text`` and ``other_line`` are the rendered label probability and
    the line of a candidate that was not logged; rendering them here, once,
    keeps per-row expressions small.  One partial aggregate per task and one
    final merge, whatever the size of the log.
    """
    from logpolicy.functions.numbers import plain_double
    from logpolicy.functions.tokens import numeric_token
    price = F.col(price_col or spec.action_numeric[0])
    rows = clean.select(action_to_index(F.col(spec.action_col), spec).alias("position"), price.alias("price"), price.try_cast("decimal(28,18)").alias("exact"))
    inexact = F.when(F.col("exact").isNull(), F.col("price"))
    sums = rows.groupBy("position").agg(F.count(F.lit(1)).alias("n"), F.count("price").alias("priced"), F.sum("exact").alias("exact"), F.sum(inexact).alias("rest"))
    mean = F.when(F.col("priced") > 0, F.coalesce(F.col("exact").cast("double"), F.lit(0.0)) + F.coalesce("rest", F.lit(0.0))) / F.col("priced")
    total = F.sum("n").alias("total")
    found = sums.select("position", "n", mean.alias("mean")).agg(total, *[
        F.max(F.when(F.col("position") == i, F.struct("n", "mean"))).alias(f"action{i}") for i in range(spec.k)])
    items = F.array(*[F.struct(F.lit(a).alias("action"), (F.col(f"action{i}.n") / F.col("total")).alias("prob"), F.col(f"action{i}.mean").alias("mean"))
                      for i, a in enumerate(spec.actions)])
    # The lines are made inside a function of each item, so that its long expressions name a value instead of repeating how it is computed.
    return found.select(F.transform(items, lambda x: F.struct(
        x["prob"].alias("prob"), x["mean"].alias("mean"), F.coalesce(plain_double(x["prob"]), F.lit("")).alias("prob_text"),
        F.concat(F.lit("|a "), numeric_token(spec.action_numeric[0], x["mean"]), F.lit(" |i "), x["action"], F.lit(" ")).alias("other_line"))).alias("stats")).scalar()


def outcome_to_cost(outcome: Column, spec: LogSpec = DEFAULT_SPEC, failure: int = 1, success: int = -1) -> Column:
    """Failure outcome text costs ``failure``; anything else costs ``success``."""
    return F.when(outcome == spec.failure_outcome, F.lit(failure)).otherwise(F.lit(success))


def action_to_index(action: Column, spec: LogSpec = DEFAULT_SPEC) -> Column:
    """Zero-based position of an action in the action set; null outside it."""
    pos = F.array_position(F.array(*[F.lit(a) for a in spec.actions]), action)
    return F.when(pos > 0, (pos - 1).cast("int"))


def flag_chosen(candidate: Column, logged: Column) -> Column:
    """1 where the candidate is the logged action, else 0."""
    return F.when(candidate == logged, F.lit(1)).otherwise(F.lit(0))


def _cat_feature(name: str, c: Column) -> Column:
    return F.when(c.isNotNull(), F.array(feature(categorical_name(name, c), 1.0))).otherwise(F.array().cast(FEATURE_TYPE))


def _num_feature(name: str, c: Column) -> Column:
    return F.when(c.isNotNull(), F.array(feature(name, c))).otherwise(F.array().cast(FEATURE_TYPE))


def shared_namespace(spec: LogSpec = DEFAULT_SPEC) -> Column:
    """Namespace ``s``: shared categorical features (value 1), then shared numbers; nulls omitted."""
    parts = [_cat_feature(c, F.col(c)) for c in spec.shared_categorical]
    parts += [_num_feature(c, F.col(c)) for c in spec.shared_numeric]
    return F.concat(*parts)


def observed_action_namespace(spec: LogSpec = DEFAULT_SPEC) -> Column:
    """Namespace ``a`` of the logged row: its own action features."""
    parts = [_cat_feature(c, F.col(c)) for c in spec.action_categorical]
    parts += [_num_feature(c, F.col(c)) for c in spec.action_numeric]
    return F.concat(*parts)


def fallback_namespace(mean: Column, spec: LogSpec = DEFAULT_SPEC) -> Column:
    """Namespace ``a`` of a candidate that was not logged: only the action's mean price."""
    return _num_feature(spec.action_numeric[0], mean)


def candidate_structs(stats: Column, spec: LogSpec = DEFAULT_SPEC, symmetric: bool = False) -> Column:
    """The K candidate rows of each decision as an array of structs.

    Expects the namespaces ``_s`` and ``_obs`` computed once per row.

    With ``symmetric`` every candidate carries only its action's mean price,
    so the logged row does not reveal itself to a learner.
    """
    act = F.col(spec.action_col)
    cost = outcome_to_cost(F.col(spec.outcome_col), spec).cast("double")
    observed = F.col("_obs")
    s = F.col("_s")
    rows = []
    for i, a in enumerate(spec.actions):
        st = stats[i]
        chosen = act == a
        a_ns = fallback_namespace(st["mean"], spec) if symmetric else F.when(chosen, observed).otherwise(fallback_namespace(st["mean"], spec))
        rows.append(F.struct(
            F.lit(i).alias("action_index"),
            F.lit(a).alias("action"),
            act.alias("logged_action"),
            flag_chosen(F.lit(a), act).alias("action_chosen"),
            F.when(chosen, cost).alias("cost"),
            F.when(chosen, st["prob"]).alias("prob"),
            s.alias("s"),
            a_ns.alias("a"),
            F.array(feature(a, 1.0)).alias("i"),
        ))
    return F.array(*rows)


def expand_candidates(clean: DataFrame, stats: Column | None = None, spec: LogSpec = DEFAULT_SPEC,
                      symmetric: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per decision and action of the set, always K rows.

    ``stats`` defaults to the statistics of ``clean`` itself; pass the
    training statistics to encode held-out decisions without letting them
    inform their own features.
    """
    stats = action_statistics(clean, spec) if stats is None else stats
    base = clean.select(F.col(spec.id_col).alias("decision_id"), spec.action_col, spec.outcome_col, *keep,
                        shared_namespace(spec).alias("_s"), observed_action_namespace(spec).alias("_obs"))
    return base.select("decision_id", F.inline(candidate_structs(stats, spec, symmetric)), *keep)


def logged_rows(cands: DataFrame) -> DataFrame:
    """The logged candidate of each decision."""
    return cands.filter(F.col("action_chosen") == 1)


def logged_decisions(clean: DataFrame, spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """Decisions whose action is in the set, with its position and integer cost."""
    idx = action_to_index(F.col(spec.action_col), spec)
    return (clean.filter(F.col(spec.action_col).isin(list(spec.actions)))
            .select(F.col(spec.id_col).alias("decision_id"), idx.alias("action_index"),
                    outcome_to_cost(F.col(spec.outcome_col), spec).alias("cost")))
