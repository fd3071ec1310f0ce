"""Evaluation of a policy's predictions against the log.

A prediction line is ``<zero-based action position> <decision id>``.  A run
(feature limit ``n`` x prediction set ``pred_type``) matches a logged decision
when one of its lines names that decision with its logged position.  The
report estimates the policy's loss by inverse-propensity weighting of the
matched costs.

Plan shape: predictions are shuffled once, by decision and position, and the
runs that agree on a position are packed into one row of a few numbers, which
also collapses repeated lines. These rows are joined with the log and unpacked
for the matched decisions only; per-run metrics are then a small aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ["n", "pred_type", "total_user", "avg_loss_ips", "avg_loss_0", "total_N",
                  "avg_loss_only_matched", "match_rate"]


#: A whole number as a field between single spaces; other white space may stand around it.
_WHOLE_FIELD = r"[\t\n\x0B\f\r]*[+-]?[0-9]+[\t\n\x0B\f\r]*"
#: Feature limits whose runs are packed into one number, with a bit for each limit and training set.
_PACKED = 8


def prediction_fields(value: Column) -> tuple[Column, Column]:
    """The texts of position and id in a prediction line that has both, its first two fields."""
    return F.substring_index(value, " ", 1), F.substring_index(F.substring_index(value, " ", 2), " ", -1)


def parse_predictions(lines: DataFrame, keep: tuple[str, ...] = ("source_file", "line_no", "n", "pred_type")) -> DataFrame:
    """Lines that carry a position and an id; blank, one-field and non-numeric lines drop out."""
    pos, pid = prediction_fields(F.col("value"))
    cols = [c for c in keep if c in lines.columns]
    # Runs have many lines, so each pattern is compared once, with the line as it is. Numbers out of range do not cast.
    whole = F.col("value").rlike(f"^{_WHOLE_FIELD} ") & F.col("value").rlike(f"^[^ ]* {_WHOLE_FIELD}( |$)")
    return (lines.where(whole).select(*cols, pos.try_cast("int").alias("action_index"), pid.try_cast("bigint").alias("decision_id"))
            .where("action_index is not null and decision_id is not null"))


def split_of(pred_type: Column) -> Column:
    """The log a prediction set is scored on: ``test`` on the holdout, the others on training."""
    return (F.when(pred_type == "test", F.lit("test"))
            .when(pred_type.isin("train", "train_as_test"), F.lit("train")))


def tag_run(df: DataFrame, n: int, pred_type: str) -> DataFrame:
    """Add the run key as constant columns."""
    return df.withColumns({"n": F.lit(n).cast("int"), "pred_type": F.lit(pred_type)})


def match_predictions(preds: DataFrame, logged: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Logged decisions where a run picked the logged action; one row per run and decision.

    ``logged`` has ``split, decision_id, action_index, cost`` and any ``extra``
    columns to carry.  Repeated lines collapse.
    """
    on, carried = ["decision_id", "action_index", "held_out"], ["cost", *extra]
    low = F.pmod("n", F.lit(_PACKED))
    bit = 2 * low + F.when(F.col("pred_type") == "train_as_test", 1).otherwise(0)
    # The shuffle comes first: lines of different runs meet only there, so adding them up before it would save nothing.
    packed = (preds.where(split_of(F.col("pred_type")).isNotNull())
              .select("decision_id", "action_index", (F.col("pred_type") == "test").alias("held_out"), (F.col("n") - low).alias("base"),
                      F.call_function("shiftleft", F.lit(1), bit).alias("runs"))
              .repartition(*on).groupBy(*on, "base").agg(F.bit_or("runs").alias("runs")))
    log = (logged.where(F.col("split").isin("train", "test")).withColumn("held_out", F.col("split") == "test")
           .groupBy(*on).agg(*[F.first(c).alias(c) for c in carried]))
    bits = F.filter(F.array(*[F.lit(i) for i in range(2 * _PACKED)]), lambda i: F.call_function("getbit", F.col("runs"), i) == 1)
    found = packed.join(log, on).select("*", F.explode(bits).alias("bit"))
    pred_type = F.when(F.col("held_out"), "test").when(F.col("bit") % 2 == 1, "train_as_test").otherwise("train")
    return found.select(F.when(F.col("held_out"), "test").otherwise("train").alias("split"), "decision_id", "action_index",
                        (F.col("base") + F.floor(F.col("bit") / 2)).cast("int").alias("n"), pred_type.alias("pred_type"), *carried)


def ips_weight(matched: DataFrame, k: int = 3, prob: str | None = None) -> DataFrame:
    """Weighted cost: ``cost * k`` (uniform logging) or ``cost / prob`` (logged propensity)."""
    w = F.col("cost") * F.lit(k) if prob is None else F.col("cost") / F.col(prob)
    return matched.withColumns({"num_action": F.lit(k), "weighted_cost": w.cast("double"),
                                "cost": F.col("cost").cast("double")})


def matched_loss(weighted: DataFrame, by: tuple[str, ...] = ("n", "pred_type")) -> DataFrame:
    """Matched decisions, mean weighted cost and mean raw cost per group."""
    return weighted.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_user"),
        F.avg("weighted_cost").alias("avg_loss_ips"),
        F.avg("cost").alias("avg_loss_0"),
    )


def logged_totals(logged: DataFrame) -> DataFrame:
    """N per split: the number of logged decisions, the report's denominator."""
    return logged.groupBy("split").agg(F.count(F.lit(1)).alias("total_N"))


def policy_report(weighted: DataFrame, logged: DataFrame, whole_log: tuple[str, ...] = ()) -> DataFrame:
    """One row per run with a match: the uniform or logged-propensity IPS report.

    ``avg_loss_only_matched`` is the inverse-propensity estimate over the whole
    log (sum of weighted costs over N); ``avg_loss_ips`` is the mean over
    matched decisions only. Each column of ``whole_log`` is added up and divided by N as well.
    """
    per_run = (weighted.groupBy("n", "pred_type", "split").agg(
        F.count(F.lit(1)).alias("total_user"),
        F.avg("weighted_cost").alias("avg_loss_ips"),
        F.avg("cost").alias("avg_loss_0"),
        F.sum("weighted_cost").alias("_wsum"), *[F.sum(c).alias(c) for c in whole_log]))
    return (per_run.join(F.broadcast(logged_totals(logged)), "split")
            .select("n", "pred_type", "total_user", "avg_loss_ips", "avg_loss_0", "total_N",
                    F.try_divide(F.col("_wsum"), F.col("total_N")).alias("avg_loss_only_matched"),
                    F.try_divide(F.col("total_user"), F.col("total_N")).alias("match_rate"),
                    *[F.try_divide(F.col(c), F.col("total_N")).alias(c) for c in whole_log]))


def uplift_intervals(matched: DataFrame, logged: DataFrame) -> DataFrame:
    """Mean cost of each run less that of the logging policy on the same decisions, with its 95% interval.

    A decision's difference is ``cost / prob - cost`` if the run picked the logged action and ``-cost`` if not, so its
    sum and its sum of squares over the whole log follow from the matched decisions and the log's totals: no row is
    made for a decision that a run missed. ``matched`` and ``logged`` have ``cost`` and ``prob``.
    """
    cost, weight = F.col("cost").cast("double"), 1 / F.col("prob")
    gain = weight * cost - cost
    runs = matched.groupBy("n", "pred_type", "split").agg(
        F.count(F.lit(1)).alias("total_user"), F.sum(weight).alias("_w"), F.sum(weight * weight).alias("_w2"),
        F.sum(gain + cost).alias("_d"), F.sum(gain * gain - cost * cost).alias("_d2"))
    totals = logged.groupBy("split").agg(F.count(F.lit(1)).alias("total_N"), F.sum(cost).alias("_c"), F.sum(cost * cost).alias("_c2"))
    n, total, squares = F.col("total_N"), F.col("_d") - F.col("_c"), F.col("_d2") + F.col("_c2")
    variance = F.when(n > 1, F.greatest(squares - total * total / n, F.lit(0.0)) / F.nullif(n - 1, F.lit(0)))
    # One row for each split.
    return (runs.join(F.broadcast(totals), "split").withColumns({"uplift": total / n, "std_error": F.sqrt(variance / n)})
            .select("n", "pred_type", "total_N", "total_user", "uplift", "std_error", (F.col("uplift") - 1.96 * F.col("std_error")).alias("low"),
                    (F.col("uplift") + 1.96 * F.col("std_error")).alias("high"), (F.col("_w") * F.col("_w") / F.col("_w2")).alias("effective_N")))


def loss_by_period(weighted: DataFrame, date_col: str = "decision_date") -> DataFrame:
    """The matched-loss metrics per run and date."""
    return matched_loss(weighted, ("n", "pred_type", date_col))


def describe_costs(weighted: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of raw and weighted costs per run."""
    aggs = [F.count(F.lit(1)).alias("matches")]
    for src, dst in (("cost", "cost"), ("weighted_cost", "weighted")):
        aggs += [F.avg(src).alias(f"{dst}_mean"), F.stddev_samp(src).alias(f"{dst}_stddev"),
                 F.min(src).alias(f"{dst}_min"), F.max(src).alias(f"{dst}_max")]
    return weighted.groupBy("n", "pred_type").agg(*aggs)


def prediction_histogram(parsed: DataFrame) -> DataFrame:
    """Parsed lines per run and position; repeated lines count each time."""
    return parsed.groupBy("n", "pred_type", "action_index").agg(F.count(F.lit(1)).alias("lines"))


def best_run(report: DataFrame, pred_type: str = "test") -> DataFrame:
    """The ``n`` of lowest held-out ``avg_loss_only_matched``; ties to the smaller ``n``; no row if none."""
    pick = F.min_by(F.struct("n", "avg_loss_only_matched", "match_rate"), F.struct("avg_loss_only_matched", "n"))
    return (report.filter(F.col("pred_type") == pred_type).agg(pick.alias("b"))
            .filter(F.col("b").isNotNull()).select("b.n", "b.avg_loss_only_matched", "b.match_rate"))


def mark_best(report: DataFrame, pred_type: str = "test") -> DataFrame:
    """Add ``best``: true on the one held-out row of lowest loss (ties to the smaller n)."""
    best = best_run(report, pred_type).select("n").scalar()
    return report.withColumn("best", F.coalesce((F.col("pred_type") == pred_type) & (F.col("n") == best), F.lit(False)))
