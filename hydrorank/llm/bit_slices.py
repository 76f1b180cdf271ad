"""Exact top-k by inner product on a bit-sliced index.

An attribute's lowest bits are dropped and the rest is kept as bitmaps over all rows, one
per bit. A query adds the slices, shifted by the bits of its weights, with bitmap arithmetic
only; that gives the slices of every row's score up to a known error. The best rows are
picked from the most significant slice downward. Rows near the boundary, whose order the
dropped bits could change, are resolved from the exact integers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrorank.llm.tiles import finite_vectors, matrix, nearest_in_blocks
from hydrorank.sources.tables import table_path

#: Lowest bits of each attribute that the index leaves out.
DROPPED = 2


class BitSlicedIndex:
    """Bitmaps of the attributes of a block of rows of integers."""

    def __init__(self, rows: np.ndarray):
        self.n = len(rows)
        self.low, self.high = rows.min(0), rows.max(0)
        pad = -self.n % 64
        self.every = self._bitmap(np.ones(self.n, bool), pad)
        self.slices = []
        for column in ((rows - self.low) >> DROPPED).T:
            self.slices.append([self._bitmap(column >> bit & 1, pad) for bit in range(int(column.max()).bit_length())])

    @staticmethod
    def _bitmap(bits: np.ndarray, pad: int) -> np.ndarray:
        return np.packbits(np.concatenate([bits.astype(bool), np.zeros(pad, bool)]), bitorder="little").view(np.uint64)

    def scores(self, weights: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Slices of each row's score, lowest first, up to a constant, and the largest error.

        A negative weight counts the distance from the attribute's largest value instead.
        """
        total: list[np.ndarray] = []
        error = 0
        for weight, slices in zip(weights.tolist(), self.slices):
            error += abs(weight) * ((1 << DROPPED) - 1)
            if weight < 0:
                slices = [~s & self.every for s in slices]
            for shift in range(abs(weight).bit_length()):
                if abs(weight) >> shift & 1 and slices:
                    total += [np.zeros_like(self.every)] * (shift + len(slices) - len(total))
                    carry = None
                    for place, s in enumerate(slices, shift):
                        half = total[place] ^ s
                        over = total[place] & s
                        if carry is not None:
                            over, half = over | half & carry, half ^ carry
                        total[place], carry = half, over
                    place = shift + len(slices)
                    while carry.any():
                        if place == len(total):
                            total.append(carry)
                            break
                        total[place], carry, place = total[place] ^ carry, total[place] & carry, place + 1
        return total, (error >> DROPPED) + 1

    def candidates(self, weights: np.ndarray, k: int) -> np.ndarray:
        """Rows that hold the k best scores: the k-th best by slices, and all within the error of it."""
        total, error = self.scores(weights)
        if k >= self.n:
            return np.arange(self.n)
        sure, open_, bound = np.zeros_like(self.every), self.every, 0
        for place in range(len(total) - 1, -1, -1):
            ones = open_ & total[place]
            if int(np.bitwise_count(sure).sum()) + int(np.bitwise_count(ones).sum()) >= k:
                open_, bound = ones, bound | 1 << place
            else:
                sure, open_ = sure | ones, open_ & ~total[place]
        # All rows whose sliced score is at least the k-th best less the error.
        bound = max(0, bound - error)
        above, equal = np.zeros_like(self.every), self.every
        for place in range(len(total) - 1, -1, -1):
            if bound >> place & 1:
                equal = equal & total[place]
            else:
                above, equal = above | equal & total[place], equal & ~total[place]
        return np.flatnonzero(np.unpackbits((above | equal).view(np.uint8), bitorder="little"))


def sliced_search(k: int):
    """A comparison that returns every pair which may be among a query's k + 1 best (itself included)."""

    def compare(queries: pa.Table, block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        a, b = matrix(queries).astype(np.int64), matrix(block).astype(np.int64)
        index = BitSlicedIndex(b)
        rows = [index.candidates(query, k + 1) for query in a]
        query, row = np.repeat(np.arange(len(a)), [len(r) for r in rows]), np.concatenate(rows)
        return query, row, np.concatenate([b[r] @ a[i] for i, r in enumerate(rows)])

    return compare


def top_by_inner_product(vectors: DataFrame, is_query: Column, k: int, query_rows: int = 128, block_rows: int = 65536) -> DataFrame:
    """(query_id, rank, vec_id, score): the k other rows with the largest integer inner product with each query.

    ``vectors`` has vec_id and vector, whose components are whole numbers. Ties go to the
    smaller id; with fewer than k other rows all are returned.
    """
    return nearest_in_blocks(vectors, is_query, k, sliced_search(k), "long", query_rows, block_rows)


def embedding_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 largest inner products of every hundredth embedding, in steps of 1/1024."""
    vectors = finite_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))
    whole = vectors.withColumn("vector", F.transform("vector", lambda x: F.floor(x * 1024).cast("double")))
    return top_by_inner_product(whole, F.col("vec_id") % 100 == 0, 10)
