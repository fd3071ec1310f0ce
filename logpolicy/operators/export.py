"""Exported ADF text: regroup lines into example records, parse and validate them.

Exported text arrives one row per line (``source_file, line_no, value``).  A
record is a maximal run of consecutive non-empty lines of one file.  Records
are found without a window over a whole file, since one file may hold a
large share of all lines: windows run over fixed-size line chunks, and the
last blank line of earlier chunks is carried in from a small per-chunk table.
Parsing then works on each record with array functions, so it needs no
shuffle.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logpolicy.functions.adf_text import LABEL_PATTERN, drop_trailing_cr, relabel_costs, strip_markers
from logpolicy.functions.numbers import trim_space
from logpolicy.functions.tokens import FEATURE_TYPE
from logpolicy.spec import ACTIONS, DEFAULT_SPEC, LogSpec

_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
NUMBER_PATTERN, VALUED_PATTERN = f"^{_NUMBER}", f"^.*:{_NUMBER}"
SHARED_PATTERN = r"^shared (-?[0-9]+)\|s"
CHUNK_LINES = 1 << 16


def clean_lines(lines: DataFrame) -> DataFrame:
    """Remove writer marks, then rewrite label outcomes as costs (1 -> -1, 0 -> 1)."""
    return lines.withColumn("value", relabel_costs(strip_markers(F.col("value"))))


def example_records(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Records of cleaned lines: ``source_file, first_line, n_lines, text``.

    One trailing carriage return per line is removed first; runs of blank
    lines separate like one.
    """
    chunk = F.floor(F.col("line_no") / F.lit(chunk_lines))
    l = lines.select("source_file", "line_no", drop_trailing_cr(F.col("value")).alias("value"), chunk.alias("chunk"))
    blank_line = F.when(F.col("value") == "", F.col("line_no"))
    upto = Window.partitionBy("source_file", "chunk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    l = l.withColumn("brk", F.max(blank_line).over(upto))
    earlier = Window.partitionBy("source_file").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = (l.groupBy("source_file", "chunk").agg(F.max(blank_line).alias("cbrk"))
               .select("source_file", "chunk", F.max("cbrk").over(earlier).alias("prev_brk")))
    keyed = (l.filter(F.col("value") != "").join(carried, ["source_file", "chunk"])
             .withColumn("rec", F.coalesce("brk", "prev_brk", F.lit(0))))
    ordered = F.array_sort(F.collect_list(F.struct("line_no", "value")))
    return (keyed.groupBy("source_file", "rec")
            .agg(F.min("line_no").alias("first_line"), F.count(F.lit(1)).cast("int").alias("n_lines"),
                 ordered.alias("_lines"))
            .select("source_file", "first_line", "n_lines",
                    F.array_join(F.transform("_lines", lambda x: x["value"]), "\n").alias("text")))


def parse_tokens(text: Column) -> Column:
    """Space-separated tokens as features: ``name`` -> (name, 1); ``name:number`` -> (name, number).

    A token whose text after its last ``:`` is not a number is dropped.
    """
    toks = F.filter(F.split(text, " "), lambda t: t != "")

    def to_feature(t):
        has = t.contains(":")
        num = F.substring_index(t, ":", -1)
        name = F.when(has, t.substr(F.lit(1), F.length(t) - F.length(num) - 1)).otherwise(t)
        value = F.when(~has, F.lit(1.0)).when(t.rlike(VALUED_PATTERN), num.try_cast("double"))
        return F.struct(name.alias("name"), value.alias("value"))

    return F.filter(F.transform(toks, to_feature), lambda f: f["value"].isNotNull()).cast(FEATURE_TYPE)


def line_action(line: Column) -> Column:
    """The action an action line names: the trimmed text after its last ``|i ``."""
    return trim_space(F.substring_index(line, "|i ", -1))


def _record_lines(text: Column) -> tuple[Column, Column]:
    lines = F.split(text, "\n")
    return lines, F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0)))


def _candidate_structs(later: Column, actions: tuple[str, ...]) -> Column:
    """For each action that a record's lines name, its position, label and features.

    The lines, and then each action's first line, are bound by a function, so that they are found once and not for every field.
    """
    def candidate(i: int, a: str, line: Column) -> Column:
        has_label = line.rlike(LABEL_PATTERN)

        def num(g: int) -> Column:
            return F.regexp_extract(line, LABEL_PATTERN, g)

        return F.struct(
            F.lit(i).alias("action_index"),
            F.when(has_label, 1).otherwise(0).alias("action_chosen"),
            F.when(has_label & num(2).rlike(NUMBER_PATTERN), num(2).try_cast("double")).alias("cost"),
            F.when(has_label & num(3).rlike(NUMBER_PATTERN), num(3).try_cast("double")).alias("prob"),
            parse_tokens(F.regexp_extract(line, r"\|a (.*)\|i ", 1)).alias("a"),
            F.array(F.struct(F.lit(a).alias("name"), F.lit(1.0).alias("value"))).alias("i"))

    def first_named(lines: Column, a: str) -> Column:
        return F.slice(F.filter(lines, lambda x: x.contains("|i ") & (line_action(x) == a)), 1, 1)

    def found(lines: Column) -> Column:
        return F.flatten(F.array(*[F.transform(first_named(lines, a), partial(candidate, i, a)) for i, a in enumerate(actions)]))

    return F.flatten(F.transform(F.array(later), found))


def _header(text: Column) -> tuple[Column, Column]:
    """A record's id and its shared features."""
    first = F.substring_index(text, "\n", 1)
    return (F.regexp_extract(first, SHARED_PATTERN, 1).try_cast("bigint"),
            parse_tokens(F.regexp_extract(first, SHARED_PATTERN + r"(.*)$", 2)))


def parse_records(records: DataFrame, actions: tuple[str, ...] = ACTIONS) -> DataFrame:
    """Candidate rows of records with a ``shared ID|s`` header, one per action line.

    The first line naming each action wins; actions outside the set are
    ignored.  A leading ``X:Y:Z`` label marks the logged line.
    """
    did, shared = _header(F.col("text"))
    rows = _candidate_structs(_record_lines(F.col("text"))[1], actions)
    return (records.select("source_file", "first_line", did.alias("decision_id"), shared.alias("s"), rows.alias("rows"))
            .filter(F.col("decision_id").isNotNull())
            # A plain explode would first filter by the rows, and parse every record again for that.
            .select("source_file", "first_line", "decision_id", "s", F.explode_outer("rows").alias("r")).where("r is not null")
            .select("source_file", "first_line", "decision_id", "r.action_index", "r.action_chosen", "r.cost",
                    "r.prob", "s", "r.a", "r.i"))


def example_decisions(records: DataFrame, spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """The decision behind each valid record: its context, and position, cost and probability of a usable label.

    A record is named by ``source_file`` and ``first_line``, since ids may repeat. Each context column is that of the
    first shared feature with its name, null if there is none or a number is not whole. A label is usable if its cost
    and probability are numbers and the probability is above 0; otherwise ``logged``, ``cost`` and ``prob`` are null.
    """
    did, shared = _header(F.col("text"))
    chosen = F.get(F.filter(_candidate_structs(_record_lines(F.col("text"))[1], spec.actions), lambda x: x["action_chosen"] == 1), 0)
    rows = validate_records(records, spec.actions).where("valid").select("source_file", "first_line", did.alias("decision_id"),
                                                                         shared.alias("s"), chosen.alias("label"))

    def level(c: str) -> Column:
        return F.get(F.filter("s", lambda f: f["name"].startswith(f"{c}_")), 0)["name"].substr(F.lit(len(c) + 2), F.lit(2**31 - 1))

    def number(c: str) -> Column:
        value = F.get(F.filter("s", lambda f: f["name"] == c), 0)["value"]
        return F.when(value.try_cast("int") == value, value.try_cast("int"))

    usable = F.col("label.cost").isNotNull() & (F.col("label.prob") > 0)
    return rows.select("source_file", "first_line", "decision_id", *[level(c).alias(c) for c in spec.shared_categorical],
                       *[number(c).alias(c) for c in spec.whole_numbers],
                       *[F.when(usable, F.col(f"label.{c}")).alias(name) for c, name in (("action_index", "logged"), ("cost", "cost"), ("prob", "prob"))])


def validate_records(records: DataFrame, actions: tuple[str, ...] = ACTIONS) -> DataFrame:
    """Shape checks of each record: header, action lines in order, at most one label, no stray lines."""
    lines, later = _record_lines(F.col("text"))
    did = F.regexp_extract(F.get(lines, 0), SHARED_PATTERN, 1).try_cast("bigint")
    act_lines = F.filter(later, lambda x: x.contains("|i "))
    n_act = F.size(act_lines)
    n_lab = F.size(F.filter(act_lines, lambda x: x.rlike(LABEL_PATTERN)))
    other = F.size(later) - n_act
    named = F.transform(act_lines, line_action)
    valid = did.isNotNull() & (named == F.array(*[F.lit(a) for a in actions])) & (n_lab <= 1) & (other == 0)
    return records.select("source_file", "first_line", "text", did.alias("decision_id"), n_act.alias("action_lines"),
                          n_lab.alias("labels"), other.cast("int").alias("other_lines"),
                          F.coalesce(valid, F.lit(False)).alias("valid"))
