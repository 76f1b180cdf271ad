"""Comparing a set of query vectors with all vectors in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def matrix(table: pa.Table) -> np.ndarray:
    """The vectors of a block, one row each, in double precision."""
    return table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float).reshape(table.num_rows, -1)


def nearest_in_blocks(vectors: DataFrame, is_query: Column, k: int, compare: Callable[[pa.Table, pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]],
                      score_type: str, query_rows: int, block_rows: int) -> DataFrame:
    """The ``k`` best partners of each query among all other rows of (vec_id, vector).

    Queries and vectors are dealt into blocks by a hash of their id, and every block of one
    is compared with every block of the other by ``compare(queries, block)``, which returns
    places of queries, places of vectors and scores: at least the k best of each query.
    Each block passes on k rows for each query; those are merged by rank, ties to smaller
    ids. Vectors of another length than the query's are not compared with it.
    """
    queries = vectors.where(is_query)
    n_queries, n_vectors = queries.count(), vectors.count()
    deal = lambda df, rows, n: df.withColumn("own", F.pmod(F.xxhash64("vec_id"), F.lit(max(1, -(-n // rows))))).withColumn("size", F.size("vector"))
    spread = lambda df, rows, n: df.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(max(1, -(-n // rows)) - 1).cast("long"))))
    left = spread(deal(queries, query_rows, n_queries), block_rows, n_vectors).select("size", F.col("own").alias("q"), F.col("other").cast("long").alias("b"), "vec_id", "vector")
    right = spread(deal(vectors, block_rows, n_vectors), query_rows, n_queries).select("size", F.col("other").cast("long").alias("q"), F.col("own").alias("b"), "vec_id", "vector")
    out = pa.float64() if score_type == "double" else pa.int64()

    def best(queries: pa.Table, block: pa.Table) -> pa.Table:
        query, row, score = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)) if not queries.num_rows or not block.num_rows else compare(queries, block)
        query_id, vec_id = queries["vec_id"].to_numpy()[query], block["vec_id"].to_numpy()[row]
        other = query_id != vec_id
        query_id, vec_id, score = query_id[other], vec_id[other], score[other]
        order = np.lexsort((vec_id, -score, query_id))
        query_id = query_id[order]
        place = np.arange(len(order)) - np.searchsorted(query_id, query_id)
        order = order[place < k]
        return pa.table({"query_id": query_id[place < k], "vec_id": vec_id[order], "score": pa.array(score[order], out)})

    found = left.groupBy("size", "q", "b").cogroup(right.groupBy("size", "q", "b")).applyInArrow(best, f"query_id long, vec_id long, score {score_type}")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def finite_vectors(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(vec_id, vector) of the rows whose vector is neither null nor empty and has only finite components."""
    fits = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (table.select(F.col(id_column).alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector"))
            .where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", fits)))
