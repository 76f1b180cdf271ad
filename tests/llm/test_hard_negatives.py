"""Hard negatives against a full search, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from hydrorank.llm import hard_negatives


def expected(rows: list[tuple], anchors: int, positives: int, negatives: int) -> list[tuple]:
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    x, out = np.floor(256 * np.array([r[2] for r in rows])), []
    for i in np.flatnonzero(ids % anchors == 0):
        score = x @ x[i]
        order = [j for j in np.lexsort((ids, -score)) if ids[j] != ids[i]]
        for p in [j for j in order if labels[j] == labels[i]][:positives]:
            hard = [j for j in order if labels[j] != labels[i] and 50 * score[p] <= 100 * score[j] <= 95 * score[p]][:negatives]
            out += [(ids[i], ids[p], k, ids[j], score[p], score[j]) for k, j in enumerate(hard, 1)]
    return sorted(tuple(map(int, r)) for r in out)


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_hard_negatives_equal_a_full_search(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 64)
    monkeypatch.setattr(hard_negatives, "SAMPLE_ROWS", 400)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8))
    x = centres[rng.integers(12, size=900)] * rng.uniform(0.5, 1.5, (900, 1)) + spread * rng.normal(size=(900, 8))
    x[100:400] = x[7]  # a third of all rows are equal
    rows = [(i, int(label), v.tolist()) for i, (label, v) in enumerate(zip(rng.integers(3, size=900), x))]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    found = hard_negatives.mine_hard_negatives(table, table["vec_id"] % 20 == 0, positives=4, negatives=2)
    assert sorted(map(tuple, found.collect())) == expected(rows, 20, 4, 2)


def test_leaves_far_from_an_anchor_are_left_out():
    rng = np.random.default_rng(6)
    centres = 10 * rng.normal(size=(8, 6))
    x = np.repeat(centres, 50, 0) + 0.01 * rng.normal(size=(400, 6))
    tree = hard_negatives.grow_tree(x, np.sqrt((x * x).sum(1).max()), 60)
    leaf = tree.leaves(tree.level(x))
    apart = [tree.distances(tree.level(x[leaf == k]), path) for k, path in enumerate(tree.paths)]
    tree.low, tree.high = [a.min(0) for a in apart], [a.max(0) for a in apart]
    least, most = tree.score_bounds(x)
    scores = x @ x.T
    for k in range(len(tree.paths)):
        assert (scores[:, leaf == k].max(1) <= most[:, k]).all() and (scores[:, leaf == k].min(1) >= least[:, k]).all()
    assert (most < scores.max(1)[:, None] * 0.9).mean() > 0.5


def test_rows_that_cannot_be_compared_take_no_part(spark):
    nan = float("nan")
    rows = [(0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.1]), (2, 2, [0.8, 0.0]), (3, None, [0.8, 0.0]), (4, 2, None), (5, 2, [nan, 1.0]), (6, 2, []), (None, 2, [0.8, 0.0]), (7, 2, [0.7]), (2, 2, [0.8, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    found = hard_negatives.mine_hard_negatives(table, table["vec_id"] == 0)
    assert [tuple(r)[:4] for r in found.orderBy("rank").collect()] == [(0, 1, 1, 2), (0, 1, 2, 2), (0, 1, 3, 7)]
    assert hard_negatives.mine_hard_negatives(table.limit(0), table["vec_id"] == 0).count() == 0
    assert hard_negatives.mine_hard_negatives(table, table["vec_id"] == 99).count() == 0
