"""Hashing of whole text columns."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from hydrorank.llm.words import text_word_hashes


def test_words_are_hashed_in_little_memory():
    texts = pa.array(["some words " * 100_000] * 2)
    tracemalloc.start()
    text_word_hashes(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 12 * texts.nbytes
