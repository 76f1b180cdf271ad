"""Places under random weights against a plain count, on sections made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from hydrorank.operators import stability

WEIGHTS = (("c", 0.2), ("a", 0.5), ("b", 0.3))
DRAWS = 500


def sections(spark, rows):
    return spark.createDataFrame(rows, "section_id string, score double, a double, b double, c double")


def shares(rows, n):
    """Share of weightings in which each scored row is among the n best."""
    rows, count = sorted(r for r in rows if r[1] is not None), {}
    for w in stability.ordered_weights(3, DRAWS):
        for r in sorted(rows, key=lambda r: (-(r[2] * w[0] + r[3] * w[1] + r[4] * w[2]), r[0]))[:n]:
            count[r[0]] = count.get(r[0], 0) + 1
    return {r[0]: count.get(r[0], 0) / DRAWS for r in rows}


def test_weights_keep_their_order_and_have_the_known_means():
    drawn = stability.ordered_weights(6, 50_000)
    assert (np.diff(drawn, axis=1) <= 0).all() and drawn.sum(axis=1) == pytest.approx(1)
    assert drawn.mean(axis=0) == pytest.approx([0.408, 0.242, 0.158, 0.103, 0.061, 0.028], abs=0.003)


def test_shares_equal_a_plain_count(spark):
    rng = random.Random(9)
    rows = [(f"{i:03d}", rng.randrange(9) / 9, *(rng.random() for _ in range(3))) for i in range(300)]
    # Many equal sections at the top, one without a score.
    rows += [(f"t{i:02d}", 0.5, 0.97, 0.9, 0.9) for i in range(30)] + [("x", None, None, 1.0, 1.0)]
    found = {r["section_id"]: r for r in stability.shortlist_stability(sections(spark, rows), WEIGHTS, 20, DRAWS).collect()}
    want = shares(rows, 20)
    assert {k: r["share"] for k, r in found.items()} == pytest.approx(want) and sum(want.values()) == pytest.approx(20)
    order = sorted((r for r in rows if r[1] is not None), key=lambda r: (-r[1], r[0]))
    assert [found[r[0]]["rank"] for r in order] == list(range(1, len(order) + 1))


def test_few_sections_are_always_among_the_best(spark):
    rows = [(str(i), 0.5, i / 9, 0.5, 0.5) for i in range(5)]
    assert {r["share"] for r in stability.shortlist_stability(sections(spark, rows), WEIGHTS, 5, DRAWS).collect()} == {1.0}
    assert stability.shortlist_stability(sections(spark, []), WEIGHTS, 5, DRAWS).count() == 0


def test_no_section_that_reaches_the_bar_is_ruled_out_and_most_others_are():
    drawn, values = stability.ordered_weights(6, 5000), np.random.default_rng(4).random((3000, 6))
    groups = stability.similar_weights(drawn)
    assert sorted(np.concatenate(groups)) == list(range(5000)) and max(map(len, groups)) <= stability.GROUP
    kept = 0
    for group in groups:
        found = stability.scores(values, drawn[group])
        levels = np.sort(found, axis=0)[-20]
        may = stability.may_reach(values, drawn[group], levels, values[np.argsort(found[:, 0])[-20]])
        assert may[(found >= levels).any(axis=1)].all()
        kept += may.mean() / len(groups)
    assert kept < 0.3
