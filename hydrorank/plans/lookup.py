"""Coordinate lookup jobs: find uncached names, resolve them, append them to the cache."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrorank.operators import lookup as lk
from hydrorank.plans.drought import folder_tag
from hydrorank.sources.scratch import materialize
from hydrorank.sources.tables import Tables, path_exists, work_dir

CACHE_SCHEMA = "name string, lat double, lon double"


def read_cache(spark: SparkSession, cache_path: str) -> DataFrame | None:
    """The stored cache, or None when it does not exist yet."""
    if not path_exists(spark, cache_path):
        return None
    return spark.read.schema(CACHE_SCHEMA).parquet(cache_path)


def run_geocode_job(spark: SparkSession, levels: DataFrame, gazetteer: DataFrame,
                    cache_path: str) -> tuple[DataFrame, int]:
    """Resolve reservoir names the stored cache lacks and append only those rows.

    New rows are computed and written to scratch first, then appended in one
    write, so a stop before the append leaves the cache as it was; a rerun
    finds nothing pending and appends nothing. Returns the whole cache with
    ``is_new`` flags and the number of cache rows without coordinates.
    """
    cache = read_cache(spark, cache_path)
    pending = lk.pending_names(levels, cache)
    new_rows = materialize(lk.resolve_names(pending, gazetteer).select("name", "lat", "lon"), "geocode-new")
    new_rows.write.mode("append").parquet(cache_path)
    stored = spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
    result = (stored.join(new_rows.select("name"), "name", "left_anti").withColumn("is_new", F.lit(False))
              .unionByName(new_rows.withColumn("is_new", F.lit(True))))
    unresolved = stored.where(F.col("lat").isNull()).count()
    return result, unresolved


def seed_cache(spark: SparkSession, cache: DataFrame, cache_path: str) -> None:
    """Start a stored cache from an existing cache table."""
    cache.select("name", "lat", "lon").write.mode("overwrite").parquet(cache_path)


# ------------------------------------------------------------ query entry points

def pending_names_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    cache = t.reservoir_geocodes if t.exists("reservoir_geocodes") else None
    return lk.pending_names(t.reservoir_levels, cache)


def resolve_names_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return lk.resolve_names(lk.pending_names(t.reservoir_levels, t.reservoir_geocodes), t.gazetteer)


def resolve_towns_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    names = t.municipalities.select(F.col("municipality").alias("name")).distinct()
    return lk.resolve_names(names, t.gazetteer, terms=None).select("name", "lat", "lon")


def extend_cache_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    resolved = lk.resolve_names(lk.pending_names(t.reservoir_levels, t.reservoir_geocodes), t.gazetteer)
    return lk.extend_cache(t.reservoir_geocodes, resolved)


def geocode_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the lookup job against a fresh copy of the folder's cache table."""
    t = Tables(spark, tables_dir)
    cache_path = work_dir(spark, folder_tag(tables_dir), "geocode_cache", uuid.uuid4().hex)
    seed_cache(spark, t.reservoir_geocodes, cache_path)
    result, unresolved = run_geocode_job(spark, t.reservoir_levels, t.gazetteer, cache_path)
    logging.getLogger(__name__).info("%s names could not be resolved", unresolved)
    return result
