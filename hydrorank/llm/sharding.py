"""Globally shuffled training shards by a two-pass external shuffle.

Pass one scatters rows uniformly over buckets that fit a task's memory, by a seeded
hash of the row. Pass two shuffles each bucket (Fisher-Yates) and numbers its rows.
Buckets follow each other, so a row's place in the whole order is the bucket's start
plus its place there; dealing that order round-robin gives shards whose row counts
differ by one at most. The number of buckets comes from the data alone, so the same seed
and rows give the same shards on every run and cluster, also when a lost task runs again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from hydrorank.sources.tables import table_path


def shuffle_into_shards(rows: DataFrame, n_shards: int, id_column: str = "doc_id", text_column: str = "text",
                        seed: int = 7, bucket_bytes: int = 8 << 20) -> DataFrame:
    """All rows with their columns, plus ``shard`` (0 to n_shards - 1) and ``slot`` (gapless from 0 in each shard).

    Null ids and texts are ordinary values; equal rows keep separate slots; an empty
    table gives no rows. Input columns named like the added ones are replaced.
    """
    rows = rows.drop("shard", "slot", "_bucket", "_start", "_place")
    n_bytes = rows.agg(F.sum(F.coalesce(F.octet_length(text_column), F.lit(0)) + 64)).first()[0] or 0
    n_buckets = max(1, -(-n_bytes // bucket_bytes))
    key = F.xxhash64(F.lit(seed), F.col(id_column), F.when(F.col(id_column).isNull(), F.col(text_column)))
    scattered = rows.withColumn("_bucket", F.pmod(key, F.lit(n_buckets)))
    # One row per bucket: their running total is small whatever the number of rows.
    starts = (scattered.groupBy("_bucket").agg(F.count("*").alias("_n"))
              .select("_bucket", (F.sum("_n").over(Window.orderBy("_bucket")) - F.col("_n")).alias("_start")))
    placed = scattered.join(starts, "_bucket")

    def shuffle(bucket: pa.Table) -> pa.Table:
        # Rows arrive in any order; a fixed order first makes the shuffle repeatable.
        order = pc.sort_indices(bucket, [(id_column, "ascending"), (text_column, "ascending")])
        number = bucket["_bucket"][0].as_py()
        place = np.random.default_rng([seed, number]).permutation(bucket.num_rows)
        return bucket.take(order).append_column("_place", pa.array(place, pa.int64()))

    out = StructType([*placed.schema.fields, StructField("_place", LongType())])
    at = F.col("_start") + F.col("_place")
    return (placed.groupBy("_bucket").applyInArrow(shuffle, out)
            .withColumn("shard", F.pmod(at, F.lit(n_shards)).cast("int"))
            .withColumn("slot", F.floor(at / n_shards).cast("long"))
            .drop("_bucket", "_start", "_place"))


def write_shards(shards: DataFrame, path: str) -> None:
    """Write each shard to a folder of its own, rows in slot order within every file."""
    (shards.repartition("shard", F.floor(F.col("slot") / 100_000)).sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in 16 shuffled shards of equal row counts."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    text = F.coalesce(F.col("text"), F.lit(""))
    return shuffle_into_shards(docs, 16).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
