"""Near duplicates in groups whose members differ by about as much as the threshold allows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from hydrorank.llm import similarity


def test_groups_around_the_threshold_equal_a_comparison_of_all_pairs(spark):
    rng, texts = random.Random(8), []
    for length in (18, 30, 150):
        base = [f"w{rng.randrange(10**6)}" for _ in range(length)]
        for _ in range(70):
            words = list(base)
            for _ in range(rng.randrange(length // 12 + 2)):
                k = rng.randrange(len(words))
                words[k : k + rng.randrange(2)] = [f"x{rng.randrange(10**6)}"]
            texts.append(" ".join(words[rng.randrange(4) :]))
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    group = list(range(len(sets)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if 100 * len(x & y) >= 75 * len(x | y):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    found = similarity.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()} == {i: (len(s), root(i)) for i, s in enumerate(sets)}


def test_keys_of_several_sets_are_found_wherever_the_sets_are(spark):
    rng = random.Random(3)
    rows = [(i, n, [1, *rng.sample(range(2, 4000), n // 2)]) for i, n in ((i, rng.choice((4, 8, 40))) for i in range(300))]
    held = {}
    for doc, n, rare in rows:
        for key, place in zip(*similarity.own_keys(n, np.array(rare, np.uint64), 8)):
            held.setdefault(int(key.view(np.int64)), []).append((doc, n, int(place)))
    want = sorted((key, *row) for key, found in held.items() if len(found) > 1 for row in found)
    found = similarity.shared_keys(spark.createDataFrame(rows, "doc_id long, n long, rare array<long>").repartition(5), 8, 9000)
    assert sorted(map(tuple, found.collect())) == want and len(want) < sum(map(len, held.values()))


def test_sets_with_very_different_parities_are_not_paired(spark):
    rows = [(7, doc, 40, 0, doc, odd, 0) for doc, odd in ((1, 0), (2, 0b11), (3, -1))]
    apart = spark.createDataFrame(rows, "key long, doc_id long, n long, place long, component long, odd1 long, odd2 long")
    assert [(r["a"], r["b"]) for r in similarity.pairs_left(apart).collect()] == [(1, 2)]


def test_documents_are_picked_by_id_without_a_shuffle_of_their_texts(spark):
    docs = spark.createDataFrame([(i * 7919 - 10**6, f"text {i}") for i in range(3000)], "doc_id long, text string")
    ids = docs.where("doc_id % 10 = 0").select("doc_id")
    picked = similarity.with_ids(docs, ids.unionByName(ids), 24_000)
    found = {r["doc_id"] for r in picked.collect()}
    assert {r["doc_id"] for r in ids.collect()} <= found and len(found) < 600 and picked.count() == len(found)
