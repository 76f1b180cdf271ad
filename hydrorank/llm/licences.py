"""Licence notices in texts: a trained paragraph classifier, confirmed by templates.

A logistic regression on sparse word n-grams (one to three words) gives every paragraph a
probability for each licence family and for "none". It learns from notices made of the
templates below, cut and worn as in real texts, and from paragraphs of the corpus. Its
probabilities are calibrated on held-out paragraphs. A family only counts if the paragraph
also shares enough three-word runs with that family's own templates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrorank.llm.words import LOWER, hash_spans, mix, text_bytes, text_slices, word_spans
from hydrorank.sources.tables import table_path

#: Usual names of each licence family.
NAMES = {
    "Apache": ["the Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"],
    "MIT": ["the MIT License", "the terms of the MIT license", "MIT License (MIT)"],
    "BSD": ["the BSD 3-Clause License", "the BSD 2-Clause License", "a BSD-style license"],
    "GPL": ["the GNU General Public License, version 3", "the GNU General Public License version 2 or later", "GPL-3.0-or-later", "the GNU GPL v3"],
    "LGPL": ["the GNU Lesser General Public License, version 3", "the GNU LGPL version 2.1", "LGPL-2.1-or-later"],
    "AGPL": ["the GNU Affero General Public License, version 3", "AGPL-3.0"],
    "MPL": ["the Mozilla Public License, version 2.0", "MPL 2.0"],
    "CC": ["CC BY-NC 4.0", "CC BY 4.0", "CC BY-SA 4.0", "the Creative Commons Attribution 4.0 International License",
           "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 license", "CC0 1.0 Universal"],
}
#: Usual sentences around a licence's name.
SENTENCES = ["Licensed under {}.", "Released under {}.", "This work is licensed under {}.", "This file is distributed under {}.",
             "The source code is available under {}.", "You may use this software under the terms of {}.", "License: {}"]
#: Sentences that name no licence but belong to one family's notice.
NOTICES = {
    "Apache": ["you may not use this file except in compliance with the License. You may obtain a copy of the License at",
               "distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied"],
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
            "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
            "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer"],
    "GPL": ["you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License"],
}
FAMILIES = [*NAMES, "none"]
NONE = len(NAMES)
#: Hashed n-grams are looked up in a table of this size.
TABLE = 1 << 22
WORD_BREAK = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])


@dataclass(frozen=True)
class LicenceModel:
    """Weights by n-gram and family, the families whose templates hold each three-word run, and the calibration."""

    ngrams: np.ndarray
    weights: np.ndarray
    held_by: np.ndarray
    bias: np.ndarray
    temperature: float


def paragraphs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, the paragraph of each word, the text of each paragraph and its number there. A line is a paragraph."""
    data, offsets = text_bytes(texts)
    starts, ends, _ = word_spans(data, offsets, WORD_BREAK)
    lines = np.flatnonzero(data == 0x0A) + 1
    begins = np.unique(np.concatenate([offsets[:-1], lines]))
    text = np.searchsorted(offsets, begins, "right") - 1
    keep = text < len(texts)
    begins, text = begins[keep], text[keep]
    number = np.arange(len(begins)) - np.searchsorted(text, text)
    return hash_spans(LOWER[data], starts, ends), np.searchsorted(begins, starts, "right") - 1, text, number


def ngrams(words: np.ndarray, paragraph: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Table places of all runs of one, two and three words within a paragraph, and their paragraph."""
    run = words
    for size in (1, 2, 3):
        if size > 1:
            run = mix(run[:-1] * np.uint64(3) + words[size - 1 :])
        whole = paragraph[: len(run)] == paragraph[size - 1 :]
        yield (run[whole] % np.uint64(TABLE)).astype(np.int64), paragraph[: len(run)][whole]


def template_paragraphs(rng: np.random.Generator, copies: int = 12) -> tuple[list[str], list[int]]:
    """Worn notices with their family, and scrambled ones that belong to none."""
    texts, labels = [], []
    for family, name in enumerate(NAMES):
        whole = [s.format(n) for s in SENTENCES for n in NAMES[name]] + NOTICES.get(name, []) * 3
        for text in whole:
            for copy in range(copies):
                words = text.split()
                if copy and len(words) > 12:  # notices are often wrapped, so a line holds a part
                    at = rng.integers(0, len(words) - 9)
                    words = words[at : at + rng.integers(9, len(words) + 1)]
                texts.append(" ".join(words))
                labels.append(family)
            texts.append(" ".join(rng.permutation(text.split())[: rng.integers(2, 9)]))
            labels.append(NONE)
    return texts, labels


def fit_licences(others: list[str], seed: int = 5, rounds: int = 300) -> LicenceModel:
    """Learn from the templates and from ``others``, paragraphs of the corpus (those near a template are left out)."""
    rng = np.random.default_rng(seed)
    texts, labels = template_paragraphs(rng)
    known = np.unique(np.concatenate([place for place, _ in ngrams(*paragraphs(pa.array(texts))[:2])]))
    held = np.zeros((len(known) + 1, NONE), np.float32)
    for family, name in enumerate(NAMES):
        own = pa.array([s.format(n) for s in SENTENCES for n in NAMES[name]] + NOTICES.get(name, []))
        *_, (place, _) = ngrams(*paragraphs(own)[:2])
        held[np.searchsorted(known, place), family] = 1
    held[:, :] *= held.sum(1, keepdims=True) <= 2  # runs of the common sentences tell nothing
    others = [x.replace("\n", " ") for x in others]
    texts, labels = texts + others, np.array(labels + [NONE] * len(others))
    counts = np.zeros((len(texts), len(known)), np.float32)
    for place, row in ngrams(*paragraphs(pa.array(texts))[:2]):
        at = np.minimum(np.searchsorted(known, place), len(known) - 1)
        hit = known[at] == place
        np.add.at(counts, (row[hit], at[hit]), 1)
    use = np.concatenate([np.ones(len(texts) - len(others), bool), counts[len(texts) - len(others) :] @ held[:-1].max(1) < 2])
    counts, labels = counts[use], labels[use]
    test = rng.random(len(labels)) < 0.2
    truth = np.eye(NONE + 1, dtype=np.float32)[labels]
    weights, bias = np.zeros((len(known), NONE + 1), np.float32), np.zeros(NONE + 1, np.float32)
    speed, speed_b = np.full_like(weights, 1e-8), np.full_like(bias, 1e-8)

    def chance(x: np.ndarray) -> np.ndarray:
        x = np.exp(x - x.max(1, keepdims=True))
        return x / x.sum(1, keepdims=True)

    train = counts[~test]
    for _ in range(rounds):
        error = (chance(train @ weights + bias) - truth[~test]) / len(train)
        slope, slope_b = train.T @ error + 1e-5 * weights, error.sum(0)
        speed += slope**2
        speed_b += slope_b**2
        weights -= 0.2 * slope / np.sqrt(speed)
        bias -= 0.2 * slope_b / np.sqrt(speed_b)
    score = counts[test] @ weights + bias
    loss = lambda t: -np.log(np.maximum(1e-9, chance(score / t)[np.arange(len(score)), labels[test]])).mean()
    return LicenceModel(known, np.vstack([weights, np.zeros(NONE + 1)]).astype(np.float32), held, bias, min((0.25, 0.5, 0.75, 1, 1.5, 2, 3), key=loss))


def scan_licences(docs: DataFrame, model: LicenceModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every paragraph that holds a licence notice: the id, ``paragraph`` (from 0), ``family``, ``probability``, ``shared_runs``.

    ``family`` is "unknown" where the classifier sees a licence but no family's templates
    confirm it. Null and empty texts have no paragraphs; repeated rows are each reported.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        table = np.full(TABLE, len(m.ngrams), np.int32)
        table[m.ngrams] = np.arange(len(m.ngrams))
        for batch in batches:
            for part in text_slices(batch, "text"):
                words, paragraph, text, number = paragraphs(part["text"])
                score, runs = np.zeros((len(text), NONE + 1), np.float32) + m.bias, np.zeros((len(text), NONE), np.float32)
                for size, (place, row) in enumerate(ngrams(words, paragraph), 1):
                    at = table[place]
                    hit = at < len(m.ngrams)
                    np.add.at(score, row[hit], m.weights[at[hit]])
                    if size == 3:
                        np.add.at(runs, row[hit], m.held_by[at[hit]])
                score = np.exp((score - score.max(1, keepdims=True)) / m.temperature)
                score /= score.sum(1, keepdims=True)
                found = np.flatnonzero(score[:, NONE] < 0.5)
                family = score[found, :NONE].argmax(1)
                confirmed = runs[found, family]
                names = [FAMILIES[f] if c >= 1 else "unknown" for f, c in zip(family, confirmed)]
                yield pa.RecordBatch.from_arrays(
                    [part["id"].take(pa.array(text[found])), pa.array(number[found], pa.int32()), pa.array(names, pa.string()),
                     pa.array((1 - score[found, NONE]).astype(float)), pa.array(confirmed.astype(np.int32))],
                    names=[id_column, "paragraph", "family", "probability", "shared_runs"])

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        scan, f"`{id_column}` {id_type}, paragraph int, family string, probability double, shared_runs int")


def sample_paragraphs(docs: DataFrame, max_rows: int = 2000, seed: int = 11) -> list[str]:
    """One whole paragraph each of at most ``max_rows`` documents; documents and places are picked by seeded hashes of the id.

    The ids are picked first, so only the texts of the sample ever leave the tasks.
    """
    lines = F.array_remove(F.split("text", "\n"), "")
    place = F.pmod(F.xxhash64(F.lit(seed), F.lit("place"), "doc_id"), F.greatest(F.size(lines), F.lit(1))).cast("int")
    order = F.xxhash64(F.lit(seed), "doc_id")
    picked = docs.where(F.length(F.translate("text", "\n", "")) > 0).select("doc_id", order.alias("order")).orderBy("order", "doc_id").limit(max_rows).collect()
    ids = docs.sparkSession.createDataFrame([(r["order"],) for r in picked], "order long").distinct()
    rows = docs.select("doc_id", order.alias("order"), F.get(lines, place).alias("line")).join(F.broadcast(ids), "order", "left_semi")
    return [r["line"] for r in rows.groupBy("order").agg(F.min("line").alias("line")).orderBy("order").collect() if r["line"] is not None]


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return scan_licences(docs, fit_licences(sample_paragraphs(docs)))
