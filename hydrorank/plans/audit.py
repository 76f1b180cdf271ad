"""Audit reports over the section ranking of one tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydrorank.operators import audit as au
from hydrorank.operators import scoring as sc
from hydrorank.operators import sensitivity as se
from hydrorank.operators import stability as st
from hydrorank.plans.drought import drought_table
from hydrorank.plans.ranking import ranking
from hydrorank.sources.tables import Tables


def ranking_summary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.ranking_summary(ranking(spark, tables_dir))


def driver_contribution_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.driver_contribution(ranking(spark, tables_dir))


def driver_profile_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.driver_profile(ranking(spark, tables_dir))


def approx_driver_profile_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.driver_profile(ranking(spark, tables_dir), approximate=True)


def driver_histogram_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.driver_histogram(ranking(spark, tables_dir))


def percentile_rank_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.percentile_rank(ranking(spark, tables_dir))


def regional_representation_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    ranked = ranking(spark, tables_dir)
    return au.regional_representation(ranked, sc.top_sections(ranked))


def regional_head_start_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    ranked = ranking(spark, tables_dir)
    top = sc.top_sections(ranked)
    return au.regional_head_start(au.regional_representation(ranked, top), top)


def top_concentration_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.top_concentration(sc.top_sections(ranking(spark, tables_dir)))


def join_coverage_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    drought = drought_table(spark, tables_dir)
    return au.join_coverage(t.census_sections, sc.towns(t.municipalities), drought, t.regions)


def weight_tolerance_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return se.weight_tolerance(ranking(spark, tables_dir))


def driver_variance_share_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return se.driver_variance_share(ranking(spark, tables_dir))


def spread_shortlist_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return se.spread_shortlist(ranking(spark, tables_dir))


def scoring_fixes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return se.scoring_fixes(ranking(spark, tables_dir))


def shortlist_stability_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.shortlist_stability(ranking(spark, tables_dir))
