"""A small classification tree for labelled tables of a few dozen rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class Node:
    label: int
    feature: int = -1
    limit: float = 0.0
    low: Node | None = None
    high: Node | None = None


def _impurity(labels: Sequence[int]) -> float:
    share = sum(labels) / len(labels)
    return len(labels) * share * (1 - share)


def fit(rows: Sequence[tuple[Sequence[float], int]], depth: int = 6) -> Node:
    """Fit labels 0 and 1 by the split that lowers Gini impurity most; ties go to the first feature and lowest limit."""
    labels = [y for _, y in rows]
    leaf = Node(int(2 * sum(labels) >= len(labels)))
    if depth == 0 or len(set(labels)) == 1:
        return leaf
    best = None
    for f in range(len(rows[0][0])):
        values = sorted({x[f] for x, _ in rows})
        for a, b in zip(values, values[1:]):
            limit = (a + b) / 2
            low, high = [y for x, y in rows if x[f] <= limit], [y for x, y in rows if x[f] > limit]
            score = _impurity(low) + _impurity(high)
            if best is None or score < best[0] - 1e-12:
                best = (score, f, limit)
    if best is None or best[0] >= _impurity(labels) - 1e-12:
        return leaf
    _, f, limit = best
    return Node(leaf.label, f, limit, fit([r for r in rows if r[0][f] <= limit], depth - 1), fit([r for r in rows if r[0][f] > limit], depth - 1))


def predict(node: Node, x: Sequence[float]) -> int:
    while node.low is not None:
        node = node.low if x[node.feature] <= node.limit else node.high
    return node.label
