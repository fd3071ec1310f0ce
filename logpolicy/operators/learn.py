"""Policy learning by reduction to cost regression, and scoring.

Two learners share one interface:

* the table learner scores each (context key, action) by the mean doubly
  robust cost of its candidates.  Its key is the shared categorical context
  left after the feature limit: ``segment``, plus ``size_a`` from limit 3 and
  ``size_b`` from limit 4 (sizes as categories, null a level of its own).
  Every step is a grouped aggregation, so it has exact SQL oracles;
* the linear learner (``logpolicy.operators.linear``) regresses the same
  doubly robust costs on hashed feature crosses.

All feature limits are handled in one plan: rows are replicated per limit
inside the stage (``explode`` of a literal array) before any partial
aggregation, so five limits cost one shuffle, not five.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logpolicy.operators.candidates import action_statistics, outcome_to_cost
from logpolicy.session import checkpoint_root
from logpolicy.spec import DEFAULT_SPEC, LogSpec

LIMITS = (1, 2, 3, 4, 5)
KEY = ("segment", "size_a", "size_b")
#: Rows of a table by context key that every task may hold, and the shares of a hot key beyond that.
BROADCAST_ROWS = 500_000
SHARES = 16


def key_columns(n: Column) -> list[Column]:
    """The context key at limit ``n``; columns outside the key are null."""
    return [F.col("segment").alias("segment"),
            F.when(n >= 3, F.col("size_a")).cast("int").alias("size_a"),
            F.when(n >= 4, F.col("size_b")).cast("int").alias("size_b")]


def per_limit(df: DataFrame, limits: tuple[int, ...], keep: list[str]) -> DataFrame:
    """Replicate rows once per limit and replace the key columns by the key of that limit."""
    n = F.explode(F.array(*[F.lit(x) for x in limits])).alias("n")
    rest = [c for c in keep if c not in KEY]
    return df.select(n, *rest, *KEY).select("n", *rest, *key_columns(F.col("n")))


def key_join(left: DataFrame, right: DataFrame, extra: list[str], deal_by: str = "decision_id") -> DataFrame:
    """Add to each row of ``left`` what ``right`` has for its limit, context key (null-safe) and ``extra`` columns, if anything.

    A few keys may hold most of ``left``, so it is not shuffled by key: ``right``, a row per key, is counted and sent to
    all tasks if it is small. A larger one is copied for each of some shares that the rows of ``left`` are dealt into by ``deal_by``.
    """
    checkpoint_root(left.sparkSession)
    right = right.checkpoint()
    on = ["n", *KEY, *extra]
    if right.count() <= BROADCAST_ROWS:
        right = F.broadcast(right)
    else:
        left = left.withColumn("share", F.pmod(F.xxhash64(deal_by), F.lit(SHARES)).cast("int"))
        right = right.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
        on.append("share")
    added = [c for c in right.columns if c not in on]
    right = right.select(*added, *[F.col(c).alias(f"right_{c}") for c in on])
    same = [F.col(c).eqNullSafe(F.col(f"right_{c}")) if c in KEY else F.col(c) == F.col(f"right_{c}") for c in on]
    return left.join(right, same, "left").select(*[c for c in left.columns if c != "share"], *added)


def table_cost_model(clean: DataFrame, limits: tuple[int, ...] = LIMITS, spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """Mean logged cost per limit, context key and action: the cost model ``c_hat``."""
    logged = (clean.filter(F.col(spec.action_col).isin(list(spec.actions)))
              .withColumn("cost", outcome_to_cost(F.col(spec.outcome_col), spec)))
    return (per_limit(logged, limits, ["action", "cost"])
            .groupBy("n", *KEY, "action")
            .agg(F.count(F.lit(1)).alias("decisions"), F.avg("cost").alias("c_hat")))


def dr_costs(cands: DataFrame, model: DataFrame, limits: tuple[int, ...] = LIMITS) -> DataFrame:
    """Doubly robust cost of every candidate at every limit.

    ``cands`` carries ``decision_id, action_index, action, action_chosen, cost,
    prob`` and the key columns.  ``dr = c_hat + (cost - c_hat) / prob`` on the
    logged candidate, ``c_hat`` elsewhere; an unseen key and action has
    ``c_hat = 0``.
    """
    rows = per_limit(cands, limits, ["decision_id", "action_index", "action", "action_chosen", "cost", "prob"])
    j = key_join(rows, model.select("n", *KEY, "action", "c_hat"), ["action"])
    c_hat = F.coalesce(F.col("c_hat"), F.lit(0.0))
    dr = F.when(F.col("action_chosen") == 1, c_hat + (F.col("cost") - c_hat) / F.col("prob")).otherwise(c_hat)
    return j.select("n", "decision_id", "action_index", "action", *KEY, c_hat.alias("c_hat"), dr.alias("dr"))


def table_policy(clean: DataFrame, limits: tuple[int, ...] = LIMITS, spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """One score per limit, key and candidate action: the mean doubly robust cost; lower is better.

    The cost model is the mean over the same decisions, so the corrections of a key and action sum to zero and
    the mean is the logged mean cost itself. One aggregation by key gives all actions; one never logged there scores 0.
    """
    rows = per_limit(clean.withColumn("cost", outcome_to_cost(F.col(spec.outcome_col), spec)), limits, [spec.action_col, "cost"])
    means = [F.avg(F.when(F.col(spec.action_col) == a, F.col("cost"))).alias(f"mean{i}") for i, a in enumerate(spec.actions)]
    scores = F.array(*[F.struct(F.lit(a).alias("action"), F.coalesce(f"mean{i}", F.lit(0.0)).alias("score"))
                       for i, a in enumerate(spec.actions)])
    return (rows.groupBy("n", *KEY).agg(F.count(F.lit(1)).alias("candidates"), *means)
            .select("n", *KEY, "candidates", F.inline(scores)).select("n", *KEY, "action", "candidates", "score"))


def table_policy_from_labels(examples: DataFrame, limits: tuple[int, ...] = LIMITS, spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """The table policy of labelled examples: their mean doubly robust cost per limit, key and action.

    ``examples`` has the key columns and ``logged, cost, prob``: position, cost and probability of the label. Each label
    has a probability of its own, so the mean is the cost model's value plus the mean of the weighted residuals.
    """
    rows = per_limit(examples.where("logged is not null"), limits, ["logged", "cost", "prob"])
    means, scores = [], []
    for i, a in enumerate(spec.actions):
        own = F.col("logged") == i
        means += [F.avg(F.when(own, F.col("cost"))).alias(f"mean{i}"), F.sum(F.when(own, F.col("cost") / F.col("prob"))).alias(f"costs{i}"),
                  F.sum(F.when(own, 1 / F.col("prob"))).alias(f"weight{i}")]
        score = F.col(f"mean{i}") + (F.col(f"costs{i}") - F.col(f"mean{i}") * F.col(f"weight{i}")) / F.col("candidates")
        scores.append(F.struct(F.lit(a).alias("action"), F.coalesce(score, F.lit(0.0)).alias("score")))
    return (rows.groupBy("n", *KEY).agg(F.count(F.lit(1)).alias("candidates"), *means)
            .select("n", *KEY, "candidates", F.inline(F.array(*scores))).select("n", *KEY, "action", "candidates", "score"))


def released_actions(log: DataFrame, policy: DataFrame, n: int, spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """The cheapest action of each context key at limit ``n``, with the log's decisions there and what the action cost.

    Scores within 1e-9 tie, and the lowest action wins. ``taken`` counts the decisions with that action, ``mean_cost`` is theirs.
    """
    act, cost = F.col(spec.action_col), outcome_to_cost(F.col(spec.outcome_col), spec)
    seen = F.array(*[F.struct(F.lit(a).alias("action"), F.count(F.when(act == a, 1)).alias("taken"), F.avg(F.when(act == a, cost)).alias("mean_cost"))
                     for a in spec.actions])
    keys = per_limit(log, (n,), [spec.action_col, spec.outcome_col]).groupBy("n", *KEY).agg(F.count(F.lit(1)).alias("decisions"), seen.alias("seen"))
    chosen = key_join(keys, score_vectors(policy, spec), [], deal_by="decisions").withColumn("r", F.get("seen", pick_cheapest(F.col("scores"), 1e-9).cast("int")))
    return chosen.select("n", *KEY, "r.action", "decisions", "r.taken", "r.mean_cost")


def pick_cheapest(scores: Column, within: float = 0.0) -> Column:
    """Position of the lowest score, a missing score counting as 0; ties, up to ``within``, go to the lowest position."""
    filled = F.transform(scores, lambda s: F.coalesce(s, F.lit(0.0)))
    if not within:
        return F.array_position(filled, F.array_min(filled)) - 1
    return F.array_position(F.transform(filled, lambda s: s <= F.array_min(filled) + within), True) - 1


def score_vectors(policy: DataFrame, spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """The policy as one row per limit and key with the K scores in position order."""
    scores = F.array(*[F.max(F.when(F.col("action") == a, F.col("score"))) for a in spec.actions])
    return policy.groupBy("n", *KEY).agg(scores.alias("scores"))


def score_table_policy(decisions: DataFrame, policy: DataFrame, limits: tuple[int, ...] = LIMITS,
                       spec: LogSpec = DEFAULT_SPEC, keep: tuple[str, ...] = (), within: float = 0.0) -> DataFrame:
    """Cheapest action position per limit and decision under a frozen table policy, with the columns to ``keep``."""
    rows = per_limit(decisions, limits, ["decision_id", *keep])
    picks = score_vectors(policy, spec).select("n", *KEY, pick_cheapest(F.col("scores"), within).cast("int").alias("pick"))
    # Without a score for its key, all actions of a decision tie.
    return key_join(rows, picks, []).select("n", "decision_id", *keep, F.coalesce("pick", F.lit(0)).alias("action_index"))


def id_blocks(df: DataFrame, blocks: int, id_col: str = "decision_id", partitions: int | None = None) -> DataFrame:
    """Add ``block = floor(blocks * rank / N)`` by rank of ``id_col`` (from 0).

    The exact global rank is found without funnelling rows through one task:
    rows are range-partitioned and sorted by id, checkpointed (which fixes
    the partitions), numbered inside each partition, and offset by the row
    counts of the partitions before it, a table of one row per partition.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(parts, id_col).sortWithinPartitions(id_col)
              .withColumn("_pid", F.spark_partition_id()).checkpoint())
    local = F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.select("_pid", F.coalesce(F.sum("_c").over(Window.orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    total = counts.agg(F.sum("_c")).scalar()
    ranked = ranged.withColumn("_local", local).join(F.broadcast(offsets), "_pid")
    rank = F.col("_off") + F.col("_local")
    return ranked.withColumn("block", F.floor(F.lit(blocks) * rank / total).cast("int")).drop("_pid", "_local", "_off")


def progressive_table_predictions(clean: DataFrame, blocks: int = 10, limits: tuple[int, ...] = LIMITS,
                                  spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """Predict each decision from earlier id blocks only, with the table learner.

    For block ``b`` an action scores ``T / C``, its total cost and number of decisions in the
    blocks below ``b``, as in ``table_policy``.  So the whole progressive pass is one
    aggregation per (limit, block, key), running sums over earlier blocks, and
    one join back; block 0 has no history and scores 0 everywhere.
    """
    act = F.col(spec.action_col)
    cost = outcome_to_cost(F.col(spec.outcome_col), spec)
    base = id_blocks(clean.select("decision_id", "action", "outcome", *KEY), blocks)
    rows = per_limit(base.withColumn("cost", cost), limits, ["decision_id", "block", "action", "cost"])
    aggs = []
    for i, a in enumerate(spec.actions):
        aggs += [F.count(F.when(act == a, 1)).alias(f"C{i}"),
                 F.sum(F.when(act == a, F.col("cost"))).alias(f"T{i}")]
    per_block = rows.groupBy("n", "block", *KEY).agg(*aggs)
    earlier = Window.partitionBy("n", *KEY).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = [f"{x}{i}" for i in range(spec.k) for x in "CT"]
    cum = per_block.select("n", "block", *KEY, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in sums])
    scores = [F.when(F.col(f"C{i}") > 0, F.col(f"T{i}") / F.col(f"C{i}")).otherwise(F.lit(0.0)) for i in range(spec.k)]
    cum = cum.select("n", "block", *KEY, pick_cheapest(F.array(*scores)).cast("int").alias("action_index"))
    j = key_join(rows.select("n", "decision_id", "block", *KEY), cum, ["block"])
    return j.select("n", F.lit("train").alias("pred_type"), "decision_id", "block", "action_index")


def candidate_costs(clean: DataFrame, stats: Column | None = None, spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """Candidates with only the columns learning needs: position, action, logged flag, cost, prob and key."""
    stats = action_statistics(clean, spec) if stats is None else stats
    act = F.col(spec.action_col)
    cost = outcome_to_cost(F.col(spec.outcome_col), spec).cast("double")
    rows = F.array(*[F.struct(F.lit(i).alias("action_index"), F.lit(a).alias("action"),
                              F.when(act == a, 1).otherwise(0).alias("action_chosen"),
                              F.when(act == a, cost).alias("cost"), F.when(act == a, stats[i]["prob"]).alias("prob"))
                     for i, a in enumerate(spec.actions)])
    return clean.select("decision_id", F.inline(rows), *KEY)
