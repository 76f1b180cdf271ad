"""Typed access to the input tables.

Every table is read with an explicit schema, so nothing is inferred and a
drifted file fails loudly instead of silently changing types. Raw exports
(the register and the weekly reservoir report) are read as all-text and
parsed by the jobs themselves.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType, LongType, StringType, StructField, StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D = StringType(), LongType(), DoubleType()

SCHEMAS: dict[str, StructType] = {
    "water_readings": _schema(
        ("row_no", L), ("region", S), ("province", S), ("city", S), ("sample_code", S),
        ("network", S), ("operator", S), ("sample_date", S), ("point_code", S),
        ("laboratory", S), ("bulletin_class", S), ("parameter", S), ("value", S), ("unit", S)),
    "reservoir_levels": _schema(
        ("basin", S), ("reservoir", S), ("reading_time", S), ("capacity", S), ("stored", S), ("hydro", S)),
    "spi_stations": _schema(
        ("station_code", S), ("station", S), ("lat", D), ("lon", D),
        ("spi_1", D), ("spi_3", D), ("spi_6", D), ("spi_12", D), ("spi_24", D)),
    "municipalities": _schema(
        ("row_no", L), ("cpro", L), ("cmun", L), ("municipality", S), ("codauto", L),
        ("lat", D), ("lon", D), ("generation_l_day", D), ("generation_norm", D), ("non_potability", D)),
    "census_sections": _schema(
        ("section_id", S), ("codauto", L), ("cpro", L), ("cmun", L), ("municipality", S),
        ("lon", D), ("lat", D), ("income_2024", D), ("income_norm", D), ("demographic_fit_norm", D)),
    "regions": _schema(
        ("codauto", L), ("region", S), ("population_norm", D), ("bottled_norm", D),
        ("non_potable_norm", D), ("water_stress", D), ("consumption_l_person", D), ("potable_access_pct", D)),
    "gazetteer": _schema(("query", S), ("lat", D), ("lon", D)),
    "reservoir_geocodes": _schema(("name", S), ("lat", D), ("lon", D)),
    "provinces": _schema(("cpro", L), ("province", S)),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of a table inside a tables folder."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """The input tables of one folder, read lazily with explicit schemas."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, table_path(self.base_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system Spark uses for it."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf).exists(jpath)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what a folder holds; none if it does not exist."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(jpath)] if fs.exists(jpath) else []


def child_folders(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Numbers of the completely written tables ``<prefix><number>`` in a folder, ascending."""
    return sorted(int(name.removeprefix(prefix)) for name in child_names(spark, path)
                  if name.startswith(prefix) and path_exists(spark, f"{path}/{name}/_SUCCESS"))


def work_dir(spark: SparkSession, *parts: str) -> str:
    """Folder for tables a job writes, under the cluster's shared checkpoint folder.

    ``hydrorank.output.dir`` wins when set; otherwise the shared folder named by
    ``spark.checkpoint.dir`` is used, so that every executor can reach it.
    """
    root = spark.conf.get("hydrorank.output.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir (or hydrorank.output.dir) to a shared folder")
    root = root.rstrip("/")
    # Keep URIs (hdfs://..., s3a://..., file:/...) as they are; make bare local paths absolute.
    if not re.match(r"^[A-Za-z][A-Za-z0-9+.-]*:", root) and not root.startswith("/"):
        root = os.path.abspath(root)
    return "/".join([root, "hydrorank", *parts])
