"""Drought job: weekly levels, SPI stations and coordinates to a score per town.

Reservoir branch: typed levels -> risk per reservoir; cache coordinates ->
reservoir points -> widening-radius links per town -> reservoir stress.
Station branch: SPI -> station risk -> p95 scaling -> two nearest stations
per town -> blended station risk. Both are left-joined onto every town.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrorank.functions.constants import NEAREST_STATIONS
from hydrorank.functions.geo import haversine_km
from hydrorank.operators import drought as dr
from hydrorank.operators import spatial as sp
from hydrorank.operators.scoring import towns
from hydrorank.sources.scratch import materialize
from hydrorank.sources.sinks import write_parquet
from hydrorank.sources.snapshots import input_fingerprint, reuse_or_build, store_build
from hydrorank.sources.tables import Tables, table_path, work_dir

STATION_LINK_TYPE = "array<struct<station_code:string,station:string,distance_km:double,risk_norm:double>>"


def folder_tag(path: str) -> str:
    """Short stable tag of an input folder, to keep outputs of different inputs apart."""
    return hashlib.sha1(path.encode("utf-8")).hexdigest()[:12]


def typed_levels(t: Tables) -> DataFrame:
    return dr.parse_reservoir_levels(t.reservoir_levels)


def reservoir_risk_table(t: Tables) -> DataFrame:
    return dr.reservoir_risk(typed_levels(t))


def reservoir_point_table(t: Tables) -> DataFrame:
    return sp.reservoir_points(t.reservoir_levels, t.reservoir_geocodes)


def reservoir_links(t: Tables, by_pair: bool = False) -> DataFrame:
    # Written once: every radius reads the points, and the whole report would be searched for names each time.
    points = materialize(reservoir_point_table(t).where(F.col("lat").isNotNull() & F.col("lon").isNotNull()), "reservoir-points")
    town_rows = towns(t.municipalities).select("cpro", "cmun", "municipality", "lat", "lon")
    return sp.widening_radius_join(town_rows, points, by_pair=by_pair)


def scaled_stations(t: Tables, escalate: bool = False, approximate: bool = False) -> DataFrame:
    risk = dr.station_risk(t.spi_stations, escalate=escalate)
    return dr.percentile_scale(risk, approximate=approximate)


def station_links(t: Tables, escalate: bool = False, k: int = NEAREST_STATIONS) -> DataFrame:
    """Each town with coordinates and its k nearest stations (with risk), nearest first."""
    stations = scaled_stations(t, escalate).select(
        "station_code", "station", F.col("lat").alias("r_lat"), F.col("lon").alias("r_lon"), "risk_norm")
    town_rows = towns(t.municipalities).select("cpro", "cmun", "municipality", "lat", "lon")
    located = town_rows.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    near = sp.nearest_neighbours(located.select("cpro", "cmun", "lat", "lon"), stations, k,
                                 ["cpro", "cmun"], "station_code")
    lists = near.groupBy("cpro", "cmun").agg(F.array_sort(F.collect_list(F.struct(
        "nn_rank", "station_code", "station", "distance_km", "risk_norm"))).alias("_s"))
    lists = lists.select("cpro", "cmun", F.transform("_s", lambda s: F.struct(
        s["station_code"].alias("station_code"), s["station"].alias("station"),
        s["distance_km"].alias("distance_km"), s["risk_norm"].alias("risk_norm"))).alias("stations"))
    empty = F.array().cast(STATION_LINK_TYPE)
    return (located.select("cpro", "cmun", "municipality").join(lists, ["cpro", "cmun"], "left")
            .select("cpro", "cmun", "municipality", F.coalesce("stations", empty).alias("stations")))


def drought_scores(t: Tables, escalate: bool = False) -> DataFrame:
    """Drought score per town: blended station risk times reservoir stress."""
    stress = dr.reservoir_stress(reservoir_links(t, by_pair=True), reservoir_risk_table(t))
    blend = dr.blend_stations(station_links(t, escalate))
    out = (towns(t.municipalities).select("cpro", "cmun", "municipality")
           .join(blend.select("cpro", "cmun", "station_risk"), ["cpro", "cmun"], "left")
           .join(stress, ["cpro", "cmun"], "left"))
    return out.select("cpro", "cmun", "municipality", "station_risk", "reservoir_stress",
                      dr.drought_score(F.col("station_risk"), F.col("reservoir_stress")).alias("drought_score"))


def drought_table_path(spark: SparkSession, tables_dir: str, escalate: bool = False) -> str:
    name = "municipal_drought_escalated" if escalate else "municipal_drought"
    return work_dir(spark, folder_tag(tables_dir), name)


DROUGHT_INPUTS = ("reservoir_levels", "reservoir_geocodes", "municipalities", "spi_stations")


def _drought_fingerprint(spark: SparkSession, tables_dir: str, escalate: bool) -> str:
    inputs = [table_path(tables_dir, name) for name in DROUGHT_INPUTS]
    return input_fingerprint(spark, inputs, extra=f"drought escalate={escalate}")


def run_drought_job(spark: SparkSession, tables_dir: str, output_path: str | None = None,
                    escalate: bool = False) -> DataFrame:
    """Compute the municipal drought table, write it and return it read back.

    A table at ``output_path`` is overwritten. Without one, each run has a folder of its
    own, and later jobs that need the table reuse it while its inputs stay the same.
    """
    scores = drought_scores(Tables(spark, tables_dir), escalate)
    if output_path:
        write_parquet(scores, output_path)
        return spark.read.parquet(output_path)
    return store_build(spark, drought_table_path(spark, tables_dir, escalate), scores, _drought_fingerprint(spark, tables_dir, escalate))


def drought_table(spark: SparkSession, tables_dir: str, escalate: bool = False) -> DataFrame:
    """The municipal drought table as a model input: rebuilt only when its inputs changed."""
    return reuse_or_build(spark, drought_table_path(spark, tables_dir, escalate),
                          _drought_fingerprint(spark, tables_dir, escalate),
                          lambda: drought_scores(Tables(spark, tables_dir), escalate))


# ------------------------------------------------------------ query entry points

def read_reservoir_levels_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed levels from 2015 on, written as a table and returned."""
    return store_build(spark, work_dir(spark, folder_tag(tables_dir), "reservoir_levels_typed"), typed_levels(Tables(spark, tables_dir)))


def reservoir_annual_fill_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dr.reservoir_annual_fill(typed_levels(Tables(spark, tables_dir)))


def reservoir_risk_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reservoir_risk_table(Tables(spark, tables_dir))


def reservoir_namesakes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dr.reservoir_namesakes(Tables(spark, tables_dir).reservoir_levels)


def station_risk_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dr.station_risk(Tables(spark, tables_dir).spi_stations).select(
        "station_code", "station", "deficit", "intensity", "duration", "risk_total")


def station_risk_escalated_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dr.station_risk(Tables(spark, tables_dir).spi_stations, escalate=True).select(
        "station_code", "station", "deficit", "intensity", "duration", "risk_total")


def percentile_scale_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scaled_stations(Tables(spark, tables_dir)).select("station_code", "station", "risk_total", "risk_norm")


def approx_percentile_scale_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scaled_stations(Tables(spark, tables_dir), approximate=True).select(
        "station_code", "station", "risk_total", "risk_norm")


def station_dry_scales_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dr.station_dry_scales(Tables(spark, tables_dir).spi_stations)


def escalation_impact_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    plain = scaled_stations(t).select("station_code", F.col("risk_norm").alias("risk_norm_plain"))
    esc = scaled_stations(t, escalate=True).select("station_code", F.col("risk_norm").alias("risk_norm_escalated"))
    both = plain.join(esc, "station_code")
    moved = F.abs(F.col("risk_norm_plain") - F.col("risk_norm_escalated")) > 1e-9
    return both.withColumn("moved", F.coalesce(moved, F.col("risk_norm_plain").isNull() != F.col("risk_norm_escalated").isNull()))


def reservoir_points_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reservoir_point_table(Tables(spark, tables_dir)).select("reservoir", "lat", "lon", "zone")


def widening_radius_join_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reservoir_links(Tables(spark, tables_dir))


def nearest_stations_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_links(Tables(spark, tables_dir))


def blend_stations_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dr.blend_stations(station_links(Tables(spark, tables_dir)))


def reservoir_stress_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return dr.reservoir_stress(reservoir_links(t, by_pair=True), reservoir_risk_table(t))


def unmatched_towns_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Towns no reservoir reaches within the widest radius, with their nearest same-zone distance."""
    t = Tables(spark, tables_dir)
    links = reservoir_links(t, by_pair=True).where(F.col("reservoir").isNull())
    town_rows = sp.with_zone(towns(t.municipalities)).select("cpro", "cmun", "lat", "lon", "zone")
    lonely = town_rows.join(links.select("cpro", "cmun"), ["cpro", "cmun"], "left_semi")
    points = reservoir_point_table(t).select(
        "reservoir", F.col("lat").alias("r_lat"), F.col("lon").alias("r_lon"), "zone")
    near = sp.nearest_neighbours(lonely, points, 1, ["cpro", "cmun"], "reservoir", match_cols=["zone"])
    return (links.select("cpro", "cmun", "municipality", "zone")
            .join(near.select("cpro", "cmun", F.col("distance_km").alias("nearest_km")), ["cpro", "cmun"], "left"))


def drought_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_drought_job(spark, tables_dir)


def drought_job_escalated_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_drought_job(spark, tables_dir, escalate=True)


def assign_zone_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = Tables(spark, tables_dir).municipalities.select("row_no", "cpro", "cmun", "lat", "lon")
    return sp.with_zone(m)


def haversine_km_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance from every located census section to its located town's point."""
    t = Tables(spark, tables_dir)
    town_pts = towns(t.municipalities).select("cpro", "cmun", F.col("lat").alias("t_lat"), F.col("lon").alias("t_lon"))
    secs = t.census_sections.select("section_id", "cpro", "cmun", "lat", "lon")
    joined = secs.join(town_pts, ["cpro", "cmun"]).where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("t_lat").isNotNull() & F.col("t_lon").isNotNull())
    return joined.select("section_id", "cpro", "cmun",
                         haversine_km(F.col("lat"), F.col("lon"), F.col("t_lat"), F.col("t_lon")).alias("distance_km"))


def reservoir_risk_by_basin_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dr.reservoir_risk_by_basin(typed_levels(Tables(spark, tables_dir)))


def reservoir_fill_anomaly_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dr.reservoir_fill_anomaly(typed_levels(Tables(spark, tables_dir)))


def station_coverage_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, how many towns link to it and how far they are; stations without towns are kept."""
    t = Tables(spark, tables_dir)
    stations = t.spi_stations.select("station_code", F.col("lat").alias("r_lat"), F.col("lon").alias("r_lon"))
    near = sp.nearest_neighbours(towns(t.municipalities).select("cpro", "cmun", "lat", "lon"), stations,
                                 NEAREST_STATIONS, ["cpro", "cmun"], "station_code")
    served = near.groupBy("station_code").agg(
        F.count(F.lit(1)).alias("towns"), F.count_if(F.col("nn_rank") == 1).alias("nearest_towns"),
        F.min("distance_km").alias("min_km"), F.avg("distance_km").alias("mean_km"), F.max("distance_km").alias("max_km"))
    return (t.spi_stations.select("station_code", "station").join(served, "station_code", "left")
            .fillna(0, ["towns", "nearest_towns"]))


def reservoir_reach_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per linked reservoir: how many towns it serves and how far they are.

    A reservoir linked to many towns weighs on many drought scores, so this
    shows where one reservoir's risk spreads furthest.
    """
    links = reservoir_links(Tables(spark, tables_dir), by_pair=True).where(F.col("reservoir").isNotNull())
    return links.groupBy("reservoir").agg(
        F.max("zone").alias("zone"),
        F.count(F.lit(1)).alias("towns"),
        F.min("distance_km").alias("min_km"),
        F.avg("distance_km").alias("mean_km"),
        F.max("distance_km").alias("max_km"))
