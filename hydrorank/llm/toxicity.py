"""Toxicity as an ordered severity grade, by cumulative-link regression.

The model has one sparse weight per text feature, shared by all grades, and one threshold
between each pair of neighbouring grades: P(grade > k) = sigmoid(score - threshold_k).
The expected severity is the sum of those probabilities. Features are lower-case words and
word beginnings (which catch inflected forms), counted over the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from hydrorank.llm.words import LOWER, NOT_LETTER, hash_spans, text_bytes, text_slices, word_spans
from hydrorank.sources.tables import table_path

#: Features are hashed to this many weights.
N_FEATURES = 1 << 22
#: Bytes of a word that count as its beginning.
STEM_BYTES = 6
#: Marked words in a text from which it has grade 2, 3, ...
GRADE_STEPS = (3, 8)


@dataclass(frozen=True)
class SeverityModel:
    """Weights by feature (sparse) and the thresholds between grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every word occurrence (two each) and the number of features before each text."""
    data, offsets = text_bytes(texts)
    starts, ends, before = word_spans(data, offsets, NOT_LETTER)
    data = LOWER[data]
    whole = hash_spans(data, starts, ends)
    stem = hash_spans(data, starts, np.minimum(ends, starts + STEM_BYTES)) + np.uint64(1)
    return (np.stack([whole, stem], 1).reshape(-1) % np.uint64(N_FEATURES)).astype(np.int32), 2 * before


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def fit_severity(texts: pa.Array, toxic: np.ndarray, steps: tuple[int, ...] = GRADE_STEPS,
                 penalty: float = 1e-5, rounds: int = 3000) -> SeverityModel:
    """Learn from texts labelled toxic or not.

    The labels say whether, not how badly, a text is toxic. So words that occur in toxic
    texts far more often than in others are marked first, and a toxic text's grade grows with
    the number of marked words in it. The regression then learns weights and thresholds.
    """
    toxic = np.asarray(toxic, bool)
    n_bad, n_good = int(toxic.sum()), int((~toxic).sum())
    none = SeverityModel(np.zeros(0, np.int32), np.zeros(0), np.full(len(steps) + 1, 30.0))
    if not n_bad:
        return none
    parts = [slice(at, min(at + 200, len(texts))) for at in range(0, len(texts), 200)]  # bounds the memory

    def counted(part: slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found, before = features(texts[part])
        row = np.repeat(np.arange(part.start, part.stop), np.diff(before))
        pair, count = np.unique(row * N_FEATURES + found, return_counts=True)
        return pair // N_FEATURES, pair % N_FEATURES, count

    bad, good = np.zeros(N_FEATURES, np.int32), np.zeros(N_FEATURES, np.int32)
    for row, feature, _ in map(counted, parts):
        np.add.at(bad, feature[toxic[row]], 1)
        np.add.at(good, feature[~toxic[row]], 1)
    # Kept: features whose texts are toxic far more often than texts are on the whole.
    odds = np.log((bad + 0.1) / (n_bad + 0.2)) - np.log((good + 0.1) / (n_good + 0.2))
    kept = np.flatnonzero((bad >= 3) & (odds > 3))
    if not len(kept):
        return none
    column = np.full(N_FEATURES, -1)
    column[kept] = np.arange(len(kept))
    kept_only = [(row[use], column[feature[use]], count[use].astype(float)) for row, feature, count in map(counted, parts) for use in [column[feature] >= 0]]
    row, col, value = map(np.concatenate, zip(*kept_only))
    marked = np.bincount(row, value, len(texts)) / 2
    grade = np.where(toxic, 1 + np.searchsorted(steps, marked, "right"), 0)
    over = grade[:, None] > np.arange(len(steps) + 1)
    # Proximal gradient descent on the mean loss; the penalty sets useless weights to zero.
    weight, threshold = np.zeros(len(kept)), np.linspace(1, 1 + len(steps), len(steps) + 1)
    speed = np.zeros(len(kept)) + 1e-8
    speed_t = np.zeros(len(threshold)) + 1e-8
    for _ in range(rounds):
        error = _sigmoid(np.bincount(row, value * weight[col], len(texts))[:, None] - threshold) - over
        slope = np.bincount(col, value * error.sum(1)[row], len(kept)) / len(texts)
        slope_t = -error.sum(0) / len(texts)
        speed += slope**2
        speed_t += slope_t**2
        rate = 0.5 / np.sqrt(speed)
        weight = np.maximum(0, weight - rate * (slope + penalty))
        threshold = np.maximum.accumulate(threshold - 0.5 * slope_t / np.sqrt(speed_t))
    return SeverityModel(kept[weight > 0].astype(np.int32), weight[weight > 0], threshold)


def severity(texts: pa.Array, weights: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """P(grade > k) for every text and threshold; ``weights`` has one entry for every feature."""
    found, before = features(texts)
    total = np.concatenate([[0], np.cumsum(weights[found], dtype=float)])
    return _sigmoid((total[before[1:]] - total[before[:-1]])[:, None] - thresholds)


def train_on_labels(docs: DataFrame, labels: DataFrame, max_rows: int = 15_000, seed: int = 3) -> SeverityModel:
    """Fit on at most ``max_rows`` labelled documents, picked by a seeded hash of their id."""
    chosen = (labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic")
              .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(max_rows))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").toArrow()
    return fit_severity(rows["text"].combine_chunks(), rows["toxic"].to_numpy() == 1)


def score_documents(docs: DataFrame, model: SeverityModel, text_column: str = "text") -> DataFrame:
    """All columns of ``docs`` plus ``severity`` (expected grade), ``toxic_probability`` and ``grade`` (the likeliest reached).

    A null or empty text scores as a text without any known feature. Columns of ``docs``
    named like the added ones are replaced; row order and repeated rows do not matter.
    """
    added = ["severity", "toxic_probability", "grade"]
    docs = docs.drop(*added)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        weights = np.zeros(N_FEATURES, np.float32)
        weights[fitted.features] = fitted.weights
        for batch in batches:
            for part in text_slices(batch, text_column):
                over = severity(part[text_column], weights, fitted.thresholds)
                columns = [pa.array(over.sum(1)), pa.array(over[:, 0]), pa.array((over >= 0.5).sum(1), pa.int32())]
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], names=[*part.schema.names, *added])

    kinds = (DoubleType(), DoubleType(), IntegerType())
    schema = StructType([*docs.schema.fields, *map(StructField, added, kinds)])
    return docs.mapInArrow(score, schema)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity and grade of every document, by a model trained on the labels."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    model = train_on_labels(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    return score_documents(docs, model).select("doc_id", "severity", "toxic_probability", "grade", (F.col("grade") > 0).alias("toxic"))
