"""Spelling variants against a comparison of all pairs, on words made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

from hydrorank.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k:] == b[k + 1 :] or a[k + 1 :] == b[k + 1 :]


def expected(counts: dict[str, int], ratio: int = 10) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None
    rows = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (counts[w], len(near[w]), form[w], counts.get(form[w]), root)
    return rows


def test_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(4, 8))) for _ in range(300)}
    # Long words that part late, and words that begin or end like others.
    words |= {"x" * 3000, "x" * 3001, "x" * 2999 + "y", "x" * 2000 + "y" + "x" * 999, "abba" * 3, "abba" * 3 + "a", "babba" * 2}
    counts = {w: rng.choice((2, 3, 25, 40, 400)) for w in words}
    found = spelling.variant_groups(spark.createDataFrame(list(counts.items()), "word string, n long"), min_length=4)
    assert {r["word"]: tuple(r[c] for c in ("n", "n_near", "form", "form_n", "root")) for r in found.collect()} == expected(counts)


def test_variants_of_few_words(spark):
    rows = lambda *words: spark.createDataFrame([(w, 5) for w in words], "word string, n long")
    assert spelling.variant_groups(rows().limit(0)).count() == 0
    assert spelling.variant_groups(rows("letters")).first().asDict() == {"word": "letters", "n": 5, "n_near": 0, "form": None, "form_n": None, "root": "letters"}
    assert {r["word"]: r["n_near"] for r in spelling.variant_groups(rows("letters", "lettersx", "xletters", "lettesr")).collect()} == {"letters": 2, "lettersx": 1, "xletters": 1, "lettesr": 0}


def test_words_are_counted_over_whole_texts(spark):
    texts = [None, "", "Garden-GARDENS gardens2gardens", "ÉCOLIERS écoliers Écoliers", "longword " * 5000, "a" * 20000, "a" * 20000, "once only", None]
    counts = spelling.count_words(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    # Only A-Z are lower-cased.
    assert Counter({r["word"]: r["n"] for r in counts.collect()}) == {"gardens": 3, "longword": 5000, "a" * 20000: 2, "Écoliers": 2}
