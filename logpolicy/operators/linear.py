"""The linear learner: doubly robust least squares on hashed feature crosses, fitted from sums.

Candidates carry the context and their action's mean price, limited, crossed and
hashed as in ``logpolicy.operators.features``. Every such feature is a product of a
few numbers of the context and of constants of the action. So the products of two
features, which least squares adds up over the log, follow from the sums of powers of
the context's numbers. One grouped aggregation over the log gives those sums, whatever
the number of feature limits, and sums of parts of the log can be added. Fitting any
limit on any part is then a small system of equations, solved without the data.

A linear cost model is fitted on logged rows, and a linear scorer on the doubly robust
costs of all candidates. Scoring turns the weights back into one polynomial for each
kind of context and action, which Spark evaluates in a projection.

The sums have one row for each block, combination of categorical levels, logged action and set of
known numbers, so the learner suits contexts with few levels and few numbers.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from logpolicy.functions.tokens import categorical_name
from logpolicy.operators.candidates import action_statistics, action_to_index, outcome_to_cost
from logpolicy.operators.features import DEFAULT_BITS, DEFAULT_TERMS
from logpolicy.sources.policy_store import policy_store
from logpolicy.spec import DEFAULT_SPEC, LogSpec

#: Added to the diagonal of the equations, whose unknowns are scaled so that it is 1.
RIDGE = 1e-6
#: A feature's value has at most this degree in the context's numbers.
DEGREE = 2


def exponents(numbers: int, degree: int) -> list[tuple[int, ...]]:
    """The powers of each number in every product of up to ``degree`` factors."""
    return [e for e in product(range(degree + 1), repeat=numbers) if sum(e) <= degree]


def _products(spec: LogSpec, degree: int) -> list[Column]:
    """The product for each of the ``exponents``; a missing number counts as 0."""
    out = []
    for powers in exponents(len(spec.shared_numeric), degree):
        value = F.lit(1.0)
        for name, power in zip(spec.shared_numeric, powers):
            for _ in range(power):
                value = value * F.coalesce(F.col(name).cast("double"), F.lit(0.0))
        out.append(value)
    return out


def context_kind(spec: LogSpec = DEFAULT_SPEC) -> list[Column]:
    """What fixes the names of a decision's context features: its categorical tokens, and which numbers it has."""
    tokens = F.filter(F.array(*[categorical_name(c, F.col(c)) for c in spec.shared_categorical]), lambda t: t.isNotNull())
    return [tokens.alias("tokens"), F.array(*[F.col(c).isNotNull() for c in spec.shared_numeric]).alias("known")]


@dataclass(frozen=True)
class Feature:
    """A feature's slot and its value: ``factor`` times a product of the context's numbers."""

    slot: int
    factor: float
    powers: tuple[int, ...]


@dataclass(frozen=True)
class CandidateFeatures:
    """The hashed features of candidates that carry only their action's mean price."""

    means: tuple[float | None, ...]
    spec: LogSpec = DEFAULT_SPEC
    terms: tuple[str, ...] = DEFAULT_TERMS
    bits: int = DEFAULT_BITS

    def of(self, tokens: list[str], known: list[bool], action: int, limit: int) -> list[Feature]:
        """The features of one action in one kind of context, as ``hashed_features`` names and crosses them."""
        none = (0,) * len(known)
        numbers = [(name, 1.0, tuple(int(i == j) for i in range(len(known)))) for j, name in enumerate(self.spec.shared_numeric) if known[j]]
        price = self.means[action]
        spaces = {"s": [(t, 1.0, none) for t in tokens] + numbers,
                  "a": [] if price is None else [(self.spec.action_numeric[0], price, none)],
                  "i": [(self.spec.actions[action], 1.0, none)]}
        spaces = {ns: [(f"{ns}^{name}", f, p) for name, f, p in items[:limit]] for ns, items in spaces.items()}
        found = [item for items in spaces.values() for item in items]
        for term in self.terms:
            for picks in product(*[enumerate(spaces[ns]) for ns in term]):
                if len(set(term)) == 1 and any(i > j for (i, _), (j, _) in zip(picks, picks[1:])):
                    continue
                items = [item for _, item in picks]
                found.append(("*".join(name for name, _, _ in items), float(np.prod([f for _, f, _ in items])),
                              tuple(map(sum, zip(*[p for _, _, p in items])))))
        return [Feature(int(hashlib.md5(name.encode()).hexdigest()[:8], 16) % (1 << self.bits), f, p) for name, f, p in found]


@dataclass(frozen=True)
class LogSums:
    """Sums over the decisions of each block: ``rows`` of kind, block, logged position, powers, and powers times cost."""

    rows: list[tuple[tuple[str, ...], tuple[bool, ...], int, int | None, np.ndarray, np.ndarray]]
    blocks: int
    shares: tuple[float | None, ...]
    features: CandidateFeatures


def log_sums(clean: DataFrame, stats: Column | None = None, blocks: int = 1, spec: LogSpec = DEFAULT_SPEC) -> LogSums:
    """Add up what least squares needs of a cleaned log, by ``block`` if there is more than one.

    ``stats`` are the ``action_statistics`` that give propensities and mean prices, by default those of ``clean``.
    """
    stats = action_statistics(clean, spec) if stats is None else stats
    actions = clean.sparkSession.range(1).select(stats.alias("s")).first()["s"]
    cost = outcome_to_cost(F.col(spec.outcome_col), spec)
    block = F.col("block") if blocks > 1 else F.lit(0)
    sums = [F.sum(x) for x in _products(spec, 2 * DEGREE)], [F.sum(x * cost) for x in _products(spec, DEGREE)]
    # One row for each block, kind of context and logged action.
    rows = (clean.groupBy(*context_kind(spec), block.alias("block"), action_to_index(F.col(spec.action_col), spec).alias("logged"))
            .agg(F.array(*sums[0]).alias("powers"), F.array(*sums[1]).alias("costs")).collect())
    rows = sorted(((tuple(r.tokens), tuple(r.known), r.block, r.logged, np.array(r.powers), np.array(r.costs)) for r in rows), key=repr)
    return LogSums(rows, blocks, tuple(a["prob"] for a in actions), CandidateFeatures(tuple(a["mean"] for a in actions), spec))


def _solve(gram: np.ndarray, right: np.ndarray) -> np.ndarray:
    scale = np.sqrt(np.diag(gram))
    scale[scale == 0] = 1
    return np.linalg.solve(gram / np.outer(scale, scale) + RIDGE * np.eye(len(gram)), right / scale) / scale


def fit_weights(sums: LogSums, limit: int) -> list[dict[int, float]]:
    """The scorer's weight of each slot, fitted on the first 1, 2, ... blocks.

    A candidate's doubly robust cost is the cost model's value, corrected on the logged candidate by the residual
    over the propensity. The cost model is linear, so the sums that the scorer needs follow from the same products.
    """
    spec = sums.features.spec
    numbers = len(spec.shared_numeric)
    place = {e: i for i, e in enumerate(exponents(numbers, 2 * DEGREE))}
    low = {e: i for i, e in enumerate(exponents(numbers, DEGREE))}
    kinds = {(tokens, known) for tokens, known, *_ in sums.rows}
    features = {(*kind, a): sums.features.of(*kind, a, limit) for kind in kinds for a in range(spec.k)}
    slots = sorted({f.slot for found in features.values() for f in found})
    index = {slot: i for i, slot in enumerate(slots)}
    every, logged, weighted = (np.zeros((sums.blocks, len(slots), len(slots))) for _ in range(3))
    costs, weighted_costs = (np.zeros((sums.blocks, len(slots))) for _ in range(2))
    layout = {}
    for key, found in features.items():
        spread = np.zeros((len(found), len(slots)))
        spread[np.arange(len(found)), [index[f.slot] for f in found]] = [f.factor for f in found]
        pairs = np.array([[place[tuple(map(sum, zip(f.powers, g.powers)))] for g in found] for f in found])
        layout[key] = spread, pairs, np.array([low[f.powers] for f in found])
    for tokens, known, block, action, powers, cost in sums.rows:
        for a in range(spec.k):
            spread, pairs, single = layout[tokens, known, a]
            gram = spread.T @ powers[pairs] @ spread
            every[block] += gram
            if a == action:
                right = spread.T @ cost[single]
                logged[block] += gram
                costs[block] += right
                weighted[block] += gram / sums.shares[a]
                weighted_costs[block] += right / sums.shares[a]
    out = []
    for e, g, w, c, wc in zip(*[np.cumsum(x, 0) for x in (every, logged, weighted, costs, weighted_costs)]):
        model = _solve(g, c)
        out.append(dict(zip(slots, _solve(e, (e - w) @ model + wc).tolist())))
    return out


@dataclass(frozen=True)
class LinearPolicies:
    """Weights by feature limit and slot, for each number of first blocks that they were fitted on."""

    weights: dict[tuple[int, int], dict[int, float]]
    features: CandidateFeatures

    def save(self, spark: SparkSession, path: str) -> None:
        """Write each limit's weights to a folder of its own, with the settings that scoring needs."""
        rows = [(limit, after, slot, w) for (limit, after), found in self.weights.items() for slot, w in found.items()]
        settings = {"learner": "linear", "terms": self.features.terms, "bits": self.features.bits, "mean_prices": self.features.means,
                    "fitted": list(self.weights)}
        policy_store(path).save(spark.createDataFrame(rows, "n int, after int, slot int, weight double").coalesce(1), settings, partition_by="n")

    @staticmethod
    def load(spark: SparkSession, path: str, spec: LogSpec = DEFAULT_SPEC) -> LinearPolicies:
        table, settings = policy_store(path).load(spark)
        weights: dict[tuple[int, int], dict[int, float]] = {(limit, after): {} for limit, after in settings["fitted"]}
        for r in table.collect() if weights else []:  # some sixty slots for each limit and number of blocks
            weights[r.n, r.after][r.slot] = r.weight
        return LinearPolicies(weights, CandidateFeatures(tuple(settings["mean_prices"]), spec, tuple(settings["terms"]), settings["bits"]))

    def _polynomials(self, found: dict[int, float], kind: Row, limit: int) -> list[list[float]]:
        """For each action, the factor of every product of the context's numbers in its score."""
        places = {e: i for i, e in enumerate(exponents(len(kind.known), DEGREE))}
        out = [[0.0] * len(places) for _ in self.features.spec.actions]
        for a, factors in enumerate(out):
            for f in self.features.of(kind.tokens, kind.known, a, limit):
                factors[places[f.powers]] += f.factor * found.get(f.slot, 0.0)
        return out

    def predict(self, decisions: DataFrame, keep: tuple[str, ...] = (), progressive: bool = False) -> DataFrame:
        """The position of the lowest score for every decision and limit: ``n, decision_id, action_index`` and ``keep``.

        Ties go to the lowest position. With ``progressive``, each decision is scored by the weights fitted on the blocks
        before its own ``block``, and the first block gets position 0; otherwise by those of the whole log.
        """
        spec = self.features.spec
        block = F.col("block") if progressive else F.lit(max((after for _, after in self.weights), default=0))
        powers = _products(spec, DEGREE)
        base = decisions.select(F.col(spec.id_col).alias("decision_id"), *keep, block.alias("after"), *context_kind(spec),
                                *[p.alias(f"power{i}") for i, p in enumerate(powers)])
        kinds = decisions.select(*context_kind(spec)).distinct().collect()
        weights = {(limit, 0): {} for limit, _ in self.weights} | self.weights
        rows = [(limit, after, k.tokens, k.known, self._polynomials(found, k, limit)) for (limit, after), found in weights.items() for k in kinds]
        table = decisions.sparkSession.createDataFrame(rows, "n int, after int, tokens array<string>, known array<boolean>, factors array<array<double>>")
        factors = [[F.get(F.get("factors", F.lit(a)), F.lit(i)).alias(f"factor{a}_{i}") for i in range(len(powers))] for a in range(spec.k)]
        table = table.select("n", "after", "tokens", "known", *[f for row in factors for f in row])
        # Sums of columns are compiled, unlike functions of arrays, and every decision is scored once for each limit.
        scores = F.array(*[sum((F.col(f"factor{a}_{i}") * F.col(f"power{i}") for i in range(len(powers))), F.lit(0.0)) for a in range(spec.k)])
        # One row for each limit, block and kind of context, so the table is small whatever the log's size.
        return (base.join(F.broadcast(table), ["after", "tokens", "known"]).select("n", "decision_id", *keep, scores.alias("scores"))
                .select("n", "decision_id", *keep, (F.array_position("scores", F.array_min("scores")) - 1).cast("int").alias("action_index")))


def fit_policies(sums: LogSums, limits: tuple[int, ...]) -> LinearPolicies:
    """The policies of each limit, fitted on the first block, the first two, and so on up to the whole log."""
    return LinearPolicies({(limit, after): found for limit in limits for after, found in enumerate(fit_weights(sums, limit), 1)}, sums.features)
