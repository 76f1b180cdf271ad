"""Streaming jobs over a tables folder, each run with fresh state to the end of its input."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrorank.operators import drought as dr
from hydrorank.operators.scoring import towns
from hydrorank.plans.drought import folder_tag, station_links
from hydrorank.sources.tables import Tables, work_dir
from hydrorank.streaming import jobs
from hydrorank.streaming.drought import stream_drought_scores


def _state(spark: SparkSession, tables_dir: str, name: str) -> str:
    return work_dir(spark, folder_tag(tables_dir), "streams", name, uuid.uuid4().hex)


def stream_reservoir_risk_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.stream_reservoir_risk(spark, tables_dir, _state(spark, tables_dir, "reservoir_risk"))


def stream_quality_register_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.stream_quality_register(spark, tables_dir, _state(spark, tables_dir, "quality_register"))


def stream_geocode_cache_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return jobs.stream_geocode_cache(spark, tables_dir, _state(spark, tables_dir, "geocode_cache"),
                                     t.gazetteer, seed=t.reservoir_geocodes)


def town_station_risk(t: Tables) -> DataFrame:
    """Every town with its coordinates and the blended risk of its stations."""
    blend = dr.blend_stations(station_links(t)).select("cpro", "cmun", "station_risk")
    return towns(t.municipalities).select("cpro", "cmun", "municipality", "lat", "lon").join(blend, ["cpro", "cmun"], "left")


def stream_drought_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    reservoirs = t.reservoir_geocodes.select(F.col("name").alias("reservoir"), "lat", "lon")
    return stream_drought_scores(spark, tables_dir, _state(spark, tables_dir, "drought"), town_station_risk(t), reservoirs)
