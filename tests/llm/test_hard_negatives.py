"""Hard-negative mining and its search tree against comparing all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tallyframe.llm import hard_negatives, plane_tree


def _all_pairs(rows, anchors, positives=5, negatives=10, scale=256):
    whole = {}
    for key, label, vector in rows:
        if None not in (key, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            whole[key] = label, [math.floor(scale * float(np.float32(x))) for x in vector]
    score = lambda a, b: sum(x * y for x, y in zip(whole[a][1], whole[b][1]))
    found = []
    for anchor in sorted(set(anchors) & set(whole)):
        ranked = sorted((-score(anchor, other), other) for other in whole if other != anchor)
        alike = [(-s, key) for s, key in ranked if whole[key][0] == whole[anchor][0]][:positives]
        for best, positive in alike:
            inside = [(-s, key) for s, key in ranked if whole[key][0] != whole[anchor][0] and 30 * best <= -100 * s <= 90 * best]
            found += [(anchor, positive, rank + 1, key, best, s) for rank, (s, key) in enumerate(inside[:negatives])]
    return found


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(plane_tree, "LEAF_ROWS", 20)
    monkeypatch.setattr(hard_negatives, "TREE_ROWS", 150)
    rng = random.Random(6)
    centres = [[rng.gauss(0, 0.5) for _ in range(8)] for _ in range(6)]
    rows = [(key, rng.randrange(3), [x + rng.gauss(0, 0.1) for x in rng.choice(centres)]) for key in range(400)]
    # Equal vectors, short and empty ones, and rows that take no part.
    rows += [(key, key % 3, rows[0][2]) for key in range(400, 460)]
    rows += [(460, 1, [1.0, 2.0]), (461, 1, []), (462, None, [1.0] * 8), (463, 1, None), (None, 1, [1.0] * 8)]
    rows += [(464, 0, [math.nan] * 8), (465, 0, [math.inf] * 8), (466, 0, [None] * 8), (467, 2, [0.0] * 8), (468, 0, [5000.0] * 8)]
    table = spark.createDataFrame([(*row, 0.5) for row in rows], "vec_id long, label int, embedding array<float>, rank double")
    wanted = [*range(0, 400, 9), 400, 401, *range(460, 470)]
    found = hard_negatives.hard_negatives(table, table.where(table.vec_id.isin(wanted)))
    expected = _all_pairs(rows, wanted)
    assert sorted(tuple(row) for row in found.collect()) == sorted(expected)
    assert len(expected) > 1000
    assert hard_negatives.hard_negatives(table, table.limit(0)).count() == 0
    assert hard_negatives.hard_negatives(table.limit(0), table).count() == 0


@pytest.mark.parametrize(("spread", "compared_share"), [(0.05, 0.5), (3.0, 1.0)])
def test_ranges_rule_out_subtrees(spread, compared_share, monkeypatch):
    # Clustered vectors let the tree leave out much, scattered ones little.
    monkeypatch.setattr(plane_tree, "LEAF_ROWS", 50)
    rng = np.random.default_rng(7)
    vectors = np.floor(256 * (rng.normal(size=(20, 4)).repeat(200, axis=0) + spread * rng.normal(size=(4000, 4))))
    tree = plane_tree.PlaneTree.load(plane_tree.PlaneTree.build(np.arange(4000), np.zeros(4000, np.int64), vectors).save())
    compared = []
    offer = plane_tree.BestRows.offer
    monkeypatch.setattr(plane_tree.BestRows, "offer", lambda self, active, keys, *rest: (compared.append(len(active) * len(keys)), offer(self, active, keys, *rest)))
    queries = np.arange(0, 4000, 100)
    scores = vectors[queries] @ vectors.T
    high = np.quantile(scores, 0.6, axis=1)[:, None]
    best = plane_tree.BestRows(queries, np.ones(40, np.int64), vectors[queries], high - 2000, high, 3, alike=False)
    tree.search(best)
    for k in range(40):
        inside = sorted((-s, key) for key, s in enumerate(scores[k]) if high[k, 0] - 2000 <= s <= high[k, 0])[:3]
        assert [(-s, key) for s, key in zip(best.scores[k, 0], best.found[k, 0]) if np.isfinite(s)] == inside
    assert sum(compared) < compared_share * 40 * 4000
