"""Policies on exported example text, against plain loops over the parsed examples."""

from collections import defaultdict

import pytest

from logpolicy.operators.export import example_decisions, example_records
from logpolicy.plans import evaluate, export, learn
from logpolicy.plans.common import holdout_clean, training_clean
from logpolicy.sources.tables import SCHEMAS
from tests.compare import data_root


def plain_decisions(spark, root):
    """Valid examples from the parsed candidate rows: file, line -> (segment, size_a, size_b, (position, cost, prob) or None)."""
    valid = {(r.source_file, r.first_line) for r in export.validate_exported_examples(spark, root).collect() if r.valid}
    found = defaultdict(lambda: [None, None, None, None])
    for r in export.parse_exported_examples(spark, root).collect():
        key = r.source_file, r.first_line
        if key in valid:
            def size(name, r=r):
                value = next((f.value for f in r.s if f.name == name), None)
                return int(value) if value is not None and value == int(value) else None
            found[key][:3] = next((f.name[8:] for f in r.s if f.name.startswith("segment_")), None), size("size_a"), size("size_b")
            if r.action_chosen and r.cost is not None and (r.prob or 0) > 0:
                found[key][3] = r.action_index, r.cost, r.prob
    return found


def cheapest(scores):
    return next(i for i, s in enumerate(scores) if s <= min(scores) + 1e-9)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_replayed_examples_are_scored_like_decisions(spark, scale):
    root = data_root(scale)
    policy = {(r.n, r.segment, r.size_a, r.size_b, r.action): r.score for r in learn.table_policy_saved(spark, root).collect()}
    files = defaultdict(lambda: [0, []])
    for (source, _), (segment, a, b, label) in plain_decisions(spark, root).items():
        for n in range(1, 6):
            pick = cheapest([policy.get((n, segment, a if n >= 3 else None, b if n >= 4 else None, x), 0.0) for x in "123"])
            files[n, source][0] += 1
            if label:
                files[n, source][1].append((label[0] == pick, label[1], label[2]))
    expected = {}
    for key, (examples, labels) in files.items():
        hits = [(c, p) for hit, c, p in labels if hit]
        if labels:
            expected[key] = [examples, len(labels), len(hits), sum(c for _, c, _ in labels) / len(labels),
                             sum(c for c, _ in hits) / len(hits) if hits else None, sum(c / p for c, p in hits) / len(labels)]
    got = {(r.n, r.source_file): list(r)[2:] for r in learn.replay_exported_examples(spark, root).collect()}
    assert got.keys() == expected.keys() and len(got) >= 5
    for key, row in got.items():
        assert row == pytest.approx(expected[key]), key


def test_policies_learned_from_text_are_reported_on_the_holdout(spark):
    root = data_root("sf0.001")
    labelled = [d for d in plain_decisions(spark, root).values() if d[3]]
    rows = holdout_clean(spark, root).select("decision_id", "segment", "size_a", "size_b").collect()
    logged = {r.decision_id: r for r in evaluate.logged_split(holdout_clean(spark, root), "test").collect()}
    got = {r.n: list(r)[1:] for r in learn.learn_from_exported_examples(spark, root).collect()}
    assert set(got) == {1, 2, 3, 4, 5} and got[1] == pytest.approx(got[2]) and got[4] == pytest.approx(got[5])
    for n in got:
        key = lambda segment, a, b, n=n: (segment, a if n >= 3 else None, b if n >= 4 else None)
        groups = defaultdict(list)
        for *context, label in labelled:
            groups[key(*context)].append(label)
        scores = {}
        for k, labels in groups.items():
            for a in range(3):
                costs = [c for i, c, _ in labels if i == a]
                c_hat = sum(costs) / len(costs) if costs else 0
                scores[k, a] = sum(c_hat + ((c - c_hat) / p if i == a else 0) for i, c, p in labels) / len(labels)
        picks = {r.decision_id: cheapest([scores.get((key(r.segment, r.size_a, r.size_b), a), 0) for a in range(3)]) for r in rows}
        hits = [r for i, r in logged.items() if picks[i] == r.action_index]
        weighted = sum(r.cost / r.prob for r in hits)
        assert got[n] == pytest.approx([len(labelled), len(hits), weighted / len(hits), sum(r.cost for r in hits) / len(hits), len(logged),
                                        weighted / len(logged), len(hits) / len(logged)])


def test_released_actions_are_the_cheapest_of_each_context(spark):
    root = data_root("sf0.001")
    best = next(r.n for r in learn.sweep_table_policies(spark, root).collect() if r.best)
    groups = defaultdict(list)
    for log in (training_clean(spark, root), holdout_clean(spark, root)):
        for r in log.collect():
            groups[r.segment, r.size_a if best >= 3 else None, r.size_b if best >= 4 else None].append((r.action, 1 if r.outcome == "0" else -1))
    expected = {}
    for key, rows in groups.items():
        costs = {a: [c for x, c in rows if x == a] for a in "123"}
        action = "123"[cheapest([sum(c) / len(c) if c else 0 for c in costs.values()])]
        expected[key] = (action, len(rows), len(costs[action]), sum(costs[action]) / len(costs[action]) if costs[action] else None)
    assert {tuple(r)[1:4]: tuple(r)[4:] for r in learn.release_best_policy(spark, root).collect()} == expected


def test_labels_and_context_of_odd_examples(spark):
    # Made-up examples: no label, a probability of 0, a size that is not whole, two segments.
    lines = ["shared 1|s segment_male size_a:1 ", "|a |i 1 ", "|a |i 2 ", "|a |i 3 ", "",
             "shared 1|s size_a:1e999 segment_a_b segment_c ", "1:-1:0 |a |i 1 ", "|a |i 2 ", "|a |i 3 ", "",
             "shared 2|s size_a:1.5 size_b:2 size_b:3 ", "|a |i 1 ", "2:0.5:0.25 |a |i 2 ", "|a |i 3 ", "", "shared 3|s ", "|a |i 1 "]
    records = example_records(spark.createDataFrame([("f", i, v) for i, v in enumerate(lines, 1)], SCHEMAS["adf_export"]))
    assert sorted(tuple(r)[1:] for r in example_decisions(records).collect()) == [
        (1, 1, "male", 1, None, None, None, None), (6, 1, "a_b", None, None, None, None, None), (11, 2, None, None, 2, 1, 0.5, 0.25)]
