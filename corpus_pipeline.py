"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is written as
Parquet and read again as the next stage's documents, so a lost executor or a stopped run
goes on from the last finished stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrorank.llm import packing, pseudonyms, repeats, similarity, toxicity
from hydrorank.sources.scratch import materialize
from hydrorank.sources.tables import table_path, work_dir


def _with_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The original columns, the length column in line with the changed text."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.select(*columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose likeliest severity grade is 0; the model learns from the labelled documents."""
    model = toxicity.train_on_labels(spark.read.parquet(table_path(tables_dir, "documents")), spark.read.parquet(table_path(tables_dir, "labels")))
    return toxicity.score_documents(docs, model).where("grade = 0").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near duplicates, once if its row is repeated.

    Different texts under one id both stay, as do rows without an id, which cannot be told apart by it.
    """
    groups = similarity.near_duplicates(docs.where("doc_id is not null")).groupBy("doc_id")
    first = materialize(groups.agg(F.count("*").alias("n"), F.max(F.expr("doc_id = component_id")).alias("first")).where("first").select("doc_id", "n"), "first")
    # Usually empty, and small on its own, so that the texts need not be shuffled to find repeated rows.
    several = materialize(first.where("n > 1").select("doc_id"), "several")
    once = docs.join(first.where("n = 1"), "doc_id", "left_semi").select(*docs.columns)
    repeated = docs.join(several, "doc_id", "left_semi").select(*docs.columns).distinct()
    return once.unionByName(repeated).unionByName(docs.where("doc_id is null"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without passages that an earlier document holds too."""
    return _with_length(repeats.remove_repeats(docs), docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, personal data in them replaced by linked pseudonyms."""
    return _with_length(pseudonyms.pseudonymise(docs, pseudonyms.session_key(spark)), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents in packed sequences."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; the result is the last stage's."""
    docs, folder = spark.read.parquet(table_path(tables_dir, "documents")), work_dir(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
