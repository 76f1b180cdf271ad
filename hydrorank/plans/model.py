"""Model jobs: spatial clusters, learned non-potability, and rankings that use it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrorank.operators import impute as im
from hydrorank.operators import quality as q
from hydrorank.operators.scoring import towns
from hydrorank.functions.text import clean_city
from hydrorank.plans.drought import drought_table
from hydrorank.plans.ranking import build_ranking
from hydrorank.sources.scratch import materialize
from hydrorank.sources.tables import Tables

KEYS = ["cpro", "cmun"]


def town_clusters(t: Tables) -> DataFrame:
    return materialize(im.geo_clusters(towns(t.municipalities), KEYS), "geo-clusters")


def town_features(t: Tables) -> DataFrame:
    town_rows = towns(t.municipalities).select(*KEYS, "lat", "lon", "non_potability")
    return im.location_features(town_rows, town_clusters(t), KEYS)


def imputed_potability(t: Tables) -> DataFrame:
    feats = materialize(town_features(t), "imputation-features")
    return im.impute_with_forest(towns(t.municipalities), feats, KEYS)


# ------------------------------------------------------------ query entry points

def geo_clusters_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return town_clusters(Tables(spark, tables_dir))


def geo_imputation_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return imputed_potability(Tables(spark, tables_dir))


def imputation_quality_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return im.imputation_quality(materialize(town_features(t), "imputation-features"), KEYS)


def non_potability_ranges_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return im.prediction_ranges(town_features(Tables(spark, tables_dir)), KEYS)


def ranking_with_imputed_potability_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The section ranking with missing town non-potability filled by the learned model."""
    t = Tables(spark, tables_dir)
    drought = drought_table(spark, tables_dir)
    filled = materialize(imputed_potability(t), "imputed-potability")
    return build_ranking(t, drought, non_potability=filled)


def register_potability(t: Tables) -> DataFrame:
    """Non-potability per town key from the raw register, where the town's name is unique.

    Register cities are keyed by cleaned name only; a name shared by several
    towns cannot be attributed and is left out.
    """
    quality = materialize(q.quality_table(t.water_readings, places=False).select("city", "non_potability"), "register-quality")
    named = towns(t.municipalities).select(*KEYS, clean_city(F.col("municipality")).alias("city"))
    unique = named.groupBy("city").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == 1).select("city")
    return named.join(unique, "city", "left_semi").join(quality, "city").select(*KEYS, "non_potability")


def ranking_from_raw_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End to end from the raw register, reservoir report and SPI stations to the ranking.

    Drought comes from the weekly report and the stations; a town's
    non-potability comes from the register when its name identifies it,
    otherwise from the municipal table's measured value.
    """
    t = Tables(spark, tables_dir)
    drought = drought_table(spark, tables_dir)
    measured = towns(t.municipalities).select(*KEYS, F.col("non_potability").alias("_table"))
    merged = (measured.join(register_potability(t), KEYS, "left")
              .select(*KEYS, F.coalesce(F.col("non_potability"), F.col("_table")).alias("non_potability")))
    return build_ranking(t, drought, non_potability=merged)
