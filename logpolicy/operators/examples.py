"""Rendering of action-dependent-feature (ADF) examples.

An example is a shared line, one line per action in position order, and a
blank terminator (``·`` is a space)::

    shared·<id>|s·<shared tokens>·
    <action>:<cost>:<prob>·|a·<action tokens>·|i·<action>·     logged action
    |a·price:<mean price of the action>·|i·<action>·           any other action

Every token is followed by one space, so a null number leaves two spaces in a
row.  The whole example is one projection over a decision row; candidate
lines are never exploded and regrouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpolicy.functions.tokens import categorical_token, join_tokens, numeric_token
from logpolicy.operators.candidates import action_statistics, outcome_to_cost
from logpolicy.spec import DEFAULT_SPEC, LogSpec


def shared_tokens(spec: LogSpec = DEFAULT_SPEC) -> list[Column]:
    toks = [categorical_token(c, F.col(c)) for c in spec.shared_categorical]
    toks += [numeric_token(c, F.col(c), c in spec.whole_numbers) for c in spec.shared_numeric]
    return toks


def action_tokens(spec: LogSpec = DEFAULT_SPEC) -> list[Column]:
    toks = [categorical_token(c, F.col(c)) for c in spec.action_categorical]
    toks += [numeric_token(c, F.col(c), c in spec.whole_numbers) for c in spec.action_numeric]
    return toks


def shared_line(spec: LogSpec = DEFAULT_SPEC) -> Column:
    """``shared <id>|s `` followed by the shared tokens."""
    return F.concat(F.lit("shared "), F.col(spec.id_col).cast("string"), F.lit("|s "), join_tokens(shared_tokens(spec)))


def action_line(i: int, stats: Column, spec: LogSpec = DEFAULT_SPEC) -> Column:
    """The line of candidate position ``i``: labelled with observed features if logged, else the mean price.

    Expects ``_cost`` (the cost text) and ``_obs`` (the observed action tokens)
    computed once per row.
    """
    a = spec.actions[i]
    chosen_line = F.concat(F.lit(f"{a}:"), F.col("_cost"), F.lit(":"), stats[i]["prob_text"], F.lit(" |a "),
                           F.col("_obs"), F.lit(f"|i {a} "))
    return F.when(F.col(spec.action_col) == a, chosen_line).otherwise(stats[i]["other_line"])


def label_at(i: int, stats: Column, spec: LogSpec = DEFAULT_SPEC) -> Column:
    a = spec.actions[i]
    label = F.concat(F.lit(f"{a}:"), F.col("_cost"), F.lit(":"), stats[i]["prob_text"])
    return F.when(F.col(spec.action_col) == a, label).otherwise(F.lit(""))


def _rendered(clean: DataFrame, spec: LogSpec) -> DataFrame:
    """Per-row pieces shared by all candidate lines, computed once."""
    return clean.select(
        F.col(spec.id_col).alias("decision_id"), spec.action_col,
        shared_line(spec).alias("_shared"),
        outcome_to_cost(F.col(spec.outcome_col), spec).cast("string").alias("_cost"),
        join_tokens(action_tokens(spec)).alias("_obs"))


def assemble_example(shared: Column, lines: list[Column]) -> Column:
    """Shared line and action lines, each ending in a newline."""
    return F.concat(*[F.concat(x, F.lit("\n")) for x in [shared, *lines]])


def log_to_adf(clean: DataFrame, spec: LogSpec = DEFAULT_SPEC, stats: Column | None = None) -> DataFrame:
    """Cleaned decisions to finished examples: ``decision_id, value``.

    ``stats`` defaults to the log's own propensities and mean prices; pass
    training statistics to encode a held-out log with them.
    """
    stats = action_statistics(clean, spec) if stats is None else stats
    lines = [action_line(i, stats, spec) for i in range(spec.k)]
    return _rendered(clean, spec).select("decision_id", assemble_example(F.col("_shared"), lines).alias("value"))


def candidate_lines(clean: DataFrame, spec: LogSpec = DEFAULT_SPEC, stats: Column | None = None) -> DataFrame:
    """One rendered line per decision and candidate position."""
    stats = action_statistics(clean, spec) if stats is None else stats
    arr = F.array(*[F.struct(F.lit(i).alias("action_index"), action_line(i, stats, spec).alias("line"))
                    for i in range(spec.k)])
    return _rendered(clean, spec).select("decision_id", F.inline(arr))


def candidate_labels(clean: DataFrame, spec: LogSpec = DEFAULT_SPEC, stats: Column | None = None) -> DataFrame:
    """The bandit label of every candidate position; empty unless logged."""
    stats = action_statistics(clean, spec) if stats is None else stats
    arr = F.array(*[F.struct(F.lit(i).alias("action_index"), label_at(i, stats, spec).alias("label"))
                    for i in range(spec.k)])
    return _rendered(clean, spec).select("decision_id", F.inline(arr))


def order_examples(examples: DataFrame) -> DataFrame:
    """Examples in decision id order, the order a learner reads them."""
    return examples.orderBy("decision_id")
