"""Preparation of raw decision logs: collapse re-sends, validate, fill and cast.

Raw logs arrive as text fields with re-sent and copied rows.  The current log
keeps, per decision, the delivery with the latest landing time; cleaning then
keeps the listed segments, fills nulls and parses numbers strictly.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logpolicy.functions.numbers import parse_decimal, parse_whole
from logpolicy.spec import DEFAULT_SPEC, LogSpec

CLEAN_COLUMNS = ["decision_id", "outcome", "action", "segment", "balance", "size_a", "size_b",
                 "ticket", "price", "slot", "channel", "logged_at"]


def latest_by_key(df: DataFrame, key: str | list[str], order_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    Spark keeps only the first row of each key in every task before the shuffle, so re-sends and copies never travel
    twice, however many a key has. Rows equal in key and order column are copies, so any of them may win. Columns
    that are not used later are neither read nor shuffled.
    """
    keys = [key] if isinstance(key, str) else list(key)
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(order_col)))
    return df.withColumn("_place", place).where(F.col("_place") == 1).drop("_place")


def current_rows(log: DataFrame, spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """The current log: the latest delivery (``ingested_at``) of every decision."""
    return latest_by_key(log, spec.id_col, "ingested_at")


def fill_constants(df: DataFrame, values: dict) -> DataFrame:
    """Fill nulls per column with constants; columns absent from ``df`` are ignored."""
    return df.fillna({c: v for c, v in values.items() if c in df.columns})


def filter_segment(df: DataFrame, col: str, value: str) -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly."""
    return df.filter(F.col(col) == value)


def fill_by_group(df: DataFrame, col: str, by: str, values: dict, keep_others: bool = False,
                  fill: Column | None = None) -> DataFrame:
    """Fill nulls of ``col`` with a constant per group of ``by``.

    Rows whose group is null or not listed are dropped unless ``keep_others``
    (they then keep their nulls).  One pass with one conditional expression,
    not a filter per group and a union.
    """
    target = F.col(col) if fill is None else fill
    choice = None
    for level, v in values.items():
        cond = F.col(by) == level
        choice = F.when(cond, F.lit(v)) if choice is None else choice.when(cond, F.lit(v))
    out = df if keep_others else df.filter(F.col(by).isin(list(values)))
    return out.withColumn(col, F.coalesce(target, choice))


def union_segments(*dfs: DataFrame) -> DataFrame:
    """Recombine segment frames by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def cast_project(df: DataFrame, types: dict) -> DataFrame:
    """Keep the listed columns and cast them; a value that does not cast is null."""
    return df.select(*[F.col(c).try_cast(t).alias(c) if t else F.col(c) for c, t in types.items()])


def exclude_actions(log: DataFrame, actions: Iterable[str], spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """Remove decisions that took any of ``actions`` (exact text match)."""
    return log.filter(~F.col(spec.action_col).isin(list(actions)))


def split_roles(log: DataFrame, spec: LogSpec = DEFAULT_SPEC) -> tuple[DataFrame, DataFrame]:
    """The shared-feature view and the action-feature view of a log."""
    shared = log.select(spec.id_col, *spec.shared)
    action = log.select(spec.id_col, spec.action_col, *spec.action_features)
    return shared, action


def select_by_prefix(df: DataFrame, prefix: str) -> DataFrame:
    """Columns whose names start with ``prefix``."""
    return df.select(*[c for c in df.columns if c.startswith(prefix)])


def clean_log(current: DataFrame, spec: LogSpec = DEFAULT_SPEC, keep_others: bool = False) -> DataFrame:
    """Typed decisions from a current log, cleaned as the encoder expects.

    Keeps the listed segments (exact text), fills text nulls with constants,
    fills a null raw balance per segment and null raw sizes with 0, and parses
    numbers strictly: a value that is present but does not parse stays null.
    """
    group_col = spec.group_fill_col
    raw_group = F.col(group_col)
    df = current
    if not keep_others:
        df = df.filter(F.col(spec.segment_col).isin(list(spec.segment_fill)))
    choice = None
    for level, v in spec.segment_fill.items():
        cond = F.col(spec.segment_col) == level
        choice = F.when(cond, F.lit(float(v))) if choice is None else choice.when(cond, F.lit(float(v)))
    cols = {}
    for c in CLEAN_COLUMNS:
        if c not in df.columns:
            continue
        if c in spec.text_fill:
            cols[c] = F.coalesce(F.col(c), F.lit(spec.text_fill[c]))
        elif c == group_col:
            cols[c] = F.when(raw_group.isNull(), choice).otherwise(parse_decimal(raw_group))
        elif c in spec.number_fill:
            cols[c] = F.when(F.col(c).isNull(), F.lit(int(spec.number_fill[c]))).otherwise(parse_whole(F.col(c)))
        elif c in spec.shared_numeric or c in spec.action_numeric:
            cols[c] = parse_decimal(F.col(c))
        else:
            cols[c] = F.col(c)
    return df.select(*[v.alias(k) for k, v in cols.items()])


def field_rejects(current: DataFrame, spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per decision and field that breaks its rule, with the raw text and a reason.

    Built as one projection to an array of candidate rejects and an explode,
    so it runs in the same stage as the scan of the current log.
    """
    seg = F.col(spec.segment_col)
    checks = [
        (spec.segment_col, seg,
         F.when(seg.isNull(), F.lit("missing")).when(~seg.isin(list(spec.segment_fill)), F.lit("unlisted"))),
        (spec.action_col, F.col(spec.action_col),
         F.when(F.col(spec.action_col).isNotNull() & ~F.col(spec.action_col).isin(list(spec.actions)), F.lit("outside_set"))),
    ]
    if spec.outcome_col in current.columns:
        oc = F.col(spec.outcome_col)
        checks.append((spec.outcome_col, oc, F.when(oc.isNotNull() & ~oc.isin("0", "1"), F.lit("off_form"))))
    for c in spec.shared_numeric + spec.action_numeric:
        parsed = parse_whole(F.col(c)) if c in spec.whole_numbers else parse_decimal(F.col(c))
        checks.append((c, F.col(c), F.when(F.col(c).isNotNull() & parsed.isNull(), F.lit("unparsed"))))
    items = F.array(*[F.struct(F.lit(name).alias("field"), raw.alias("raw"), reason.alias("reason"))
                      for name, raw, reason in checks])
    return (current.select(spec.id_col, F.explode(F.filter(items, lambda x: x["reason"].isNotNull())).alias("r"))
            .select(spec.id_col, "r.field", "r.raw", "r.reason"))


def attach_labels(log: DataFrame, labels: DataFrame, spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """Add outcomes by id; decisions without a label, and labels without a decision, drop out."""
    return log.join(labels.select(spec.id_col, spec.outcome_col), spec.id_col, "inner")


def current_outcomes(outcomes: DataFrame, spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """Per decision, the outcome row with the latest ``recorded_at``; corrections win."""
    return latest_by_key(outcomes, spec.id_col, "recorded_at")


def labelled_current(holdout: DataFrame, outcomes: DataFrame, spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """Current held-out decisions joined with their current outcome, before cleaning."""
    cur = current_rows(holdout, spec)
    return attach_labels(cur, current_outcomes(outcomes, spec), spec)
