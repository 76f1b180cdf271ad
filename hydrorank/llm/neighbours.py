"""Nearest neighbours by cosine with int8 product tiles and exact recomputation.

Each vector is scaled to length one and rounded to 8-bit integers. A tile of integer
products then gives every cosine up to a known error. Pairs that could still be among the
best of a query are recomputed from the original vectors in double precision, so the result
equals a full search.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrorank.llm.tiles import finite_vectors, matrix, nearest_in_blocks
from hydrorank.sources.tables import table_path

TILE = 2048


def quantise(vectors: np.ndarray, norms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers, the scale of each vector, and the length of what rounding took away."""
    unit = vectors / norms[:, None]
    scale = np.abs(unit).max(1) / 127
    rounded = np.rint(unit / scale[:, None])
    return rounded.astype(np.int8), scale, np.linalg.norm(unit - rounded * scale[:, None], axis=1)


def tile_search(k: int):
    """A comparison that returns every pair which may be among a query's k + 1 nearest (itself included)."""

    def compare(queries: pa.Table, block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        a, b = matrix(queries), matrix(block)
        length_a, length_b = np.sqrt((a * a).sum(1)), np.sqrt((b * b).sum(1))
        (qa, sa, ea), (qb, sb, eb) = quantise(a, length_a), quantise(b, length_b)
        # Sums of 8-bit products are exact in single precision up to 1,000 components.
        kind = np.float32 if a.shape[1] <= 1000 else np.float64
        found = []
        for i in range(0, len(a), TILE):
            best = np.full((min(TILE, len(a) - i), k + 1), -np.inf)
            for j in range(0, len(b), TILE):
                near = (qa[i : i + TILE].astype(kind) @ qb[j : j + TILE].astype(kind).T) * sa[i : i + TILE, None] * sb[None, j : j + TILE]
                error = ea[i : i + TILE, None] + (1 + ea[i : i + TILE, None]) * eb[None, j : j + TILE] + 1e-6
                # The heap of each query: lower bounds of its best so far.
                best = -np.partition(-np.concatenate([best, near - error], 1), k, axis=1)[:, : k + 1]
                x, y = np.nonzero(near + error >= best.min(1)[:, None])
                x, y = x + i, y + j
                found.append((x, y, (a[x] * b[y]).sum(1) / (length_a[x] * length_b[y])))
        return tuple(map(np.concatenate, zip(*found)))

    return compare


def nearest_by_cosine(vectors: DataFrame, is_query: Column, k: int, query_rows: int = 4096, block_rows: int = 16384) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest other rows of each query.

    ``vectors`` has vec_id and vector. Null, zero and non-finite vectors take no part; ties
    go to the smaller id; with fewer than k other rows all are returned.
    """
    # A length that under- or overflows has no cosine either.
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    return nearest_in_blocks(vectors.where((length > 0) & (length < float("inf"))), is_query, k, tile_search(k), "double", query_rows, block_rows)


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest embeddings of every fiftieth one."""
    return nearest_by_cosine(finite_vectors(spark.read.parquet(table_path(tables_dir, "embeddings"))), F.col("vec_id") % 50 == 0, 5)
