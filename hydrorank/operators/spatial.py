"""Distance joins between towns, reservoirs and stations.

Spark plans a join on an inequality of distances as a nested loop over all
pairs. The joins here instead bucket points on the unit sphere into cubic
cells and equi-join on the cell (and zone). Within a radius, cells are as wide
as the search chord and the smaller side is copied into the 27 cells around each
of its points. The nearest points are found by splitting cells step by step and
dropping those too far away. The haversine distance then keeps the exact pairs,
so results equal a full cross join.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrorank.functions.constants import RESERVOIR_RADII_KM
from hydrorank.sources.scratch import materialize
from hydrorank.functions.geo import assign_zone, chord_for_km, grid_cell, haversine_km, neighbour_cells, unit_vector

#: The nearest search splits a cell into this many along each axis, until no cell that is left holds more than
#: FEW_POINTS or cells are FINEST_SIDE wide (about 400 m; the sphere's radius is 1).
SPLIT, FEW_POINTS, FINEST_SIDE = 4, 64, 4.0 ** -7
#: Parts into which the towns of each cell are dealt before they meet reservoirs, so that a crowded region is not one task's work.
DEALT = 8
#: Slack on chords, so that rounding drops no neighbour or tie.
ROUNDING = 1e-9


def with_zone(df: DataFrame, lat: str = "lat", lon: str = "lon", output: str = "zone") -> DataFrame:
    return df.withColumn(output, assign_zone(F.col(lat), F.col(lon)))


def _placed(points: DataFrame, radius_km: float) -> DataFrame:
    """Points that have coordinates, each with its grid cell, as wide as the radius."""
    located = points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return located.withColumn("_cell", grid_cell(F.col("lat"), F.col("lon"), chord_for_km(radius_km)))


def _cells_around(points: DataFrame, radius_km: float) -> DataFrame:
    """Points that have coordinates, copied into the 27 grid cells around each."""
    located = points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return located.withColumn("_cell", F.explode(neighbour_cells(F.col("lat"), F.col("lon"), chord_for_km(radius_km))))


def near_any(town_rows: DataFrame, points: DataFrame, radius_km: float) -> DataFrame:
    """Every town within a radius of any of the points, and some a little farther away; no pairs are formed."""
    return _placed(town_rows, radius_km).join(_cells_around(points.select("lat", "lon"), radius_km).select("_cell").distinct(), "_cell", "left_semi").drop("_cell")


def _tasks(towns: DataFrame) -> int:
    """Tasks for work on pairs. Few and small rows make very many pairs, so towns are dealt to all cores whatever their size."""
    return 2 * towns.sparkSession.sparkContext.defaultParallelism


def _within(towns: DataFrame, reservoirs: DataFrame, radius_km: float, how: str) -> DataFrame:
    """Join of towns with the reservoirs of their zone within a radius, by grid cell."""
    around = _cells_around(reservoirs.select("reservoir", "lat", "lon", F.col("zone").alias("r_zone")), radius_km)
    around = around.select("reservoir", "r_zone", F.col("_cell").alias("r_cell"), F.col("lat").alias("r_lat"), F.col("lon").alias("r_lon"),
                           F.explode(F.sequence(F.lit(0), F.lit(DEALT - 1))).alias("r_part"))
    placed = _placed(towns, radius_km).withColumn("_part", F.pmod(F.hash("cpro", "cmun"), F.lit(DEALT)))
    distance = haversine_km(F.col("lat"), F.col("lon"), F.col("r_lat"), F.col("r_lon"))
    same = (F.col("zone") == F.col("r_zone")) & (F.col("_cell") == F.col("r_cell")) & (F.col("_part") == F.col("r_part"))
    return placed.repartition(_tasks(towns), "zone", "_cell", "_part").join(around, same & (distance <= radius_km), how)


def widening_radius_join(town_rows: DataFrame, reservoirs: DataFrame,
                         radii_km: Sequence[float] = RESERVOIR_RADII_KM, by_pair: bool = False) -> DataFrame:
    """Link each town to all same-zone reservoirs within the first radius that holds any.

    ``town_rows``: cpro, cmun, municipality, lat, lon. ``reservoirs``: reservoir,
    lat, lon, zone. Output per town: zone, radius_km (NULL when none),
    n_reservoirs and ``reservoirs``, an array of (reservoir, distance rounded to
    2 places) sorted by unrounded distance then name. With ``by_pair``, each link is a
    row of its own, with ``reservoir`` and ``distance_km``, both NULL for a town without any.

    Every radius reads ``reservoirs``, which should be a stored table. Pairs far outnumber towns and reservoirs. So only the towns that each radius reaches are
    written, and pairs are formed when the result is read: a caller that sums them up by town
    or reservoir takes them by pair, and they are neither stored nor shuffled.
    """
    town = ["cpro", "cmun", "municipality", "zone"]
    # Spark moves a semi join ahead of a repartition, so the towns are dealt out when they are written.
    waiting, linked = materialize(with_zone(town_rows).select(*town, "lat", "lon").repartition(_tasks(town_rows)), "towns"), []
    for radius in sorted(radii_km):
        # Only towns that no smaller radius served go on, so dense regions never meet the wide cells.
        reached = materialize(_within(waiting, reservoirs, radius, "left_semi").drop("_cell", "_part"), "reached")
        waiting = waiting.join(reached.select("cpro", "cmun"), ["cpro", "cmun"], "left_anti")
        linked.append((radius, reached))
    if by_pair:
        out = waiting.select(*town, F.lit(None).cast("int").alias("radius_km"), F.lit(None).cast("string").alias("reservoir"), F.lit(None).cast("double").alias("distance_km"))
        distance = F.round(haversine_km(F.col("lat"), F.col("lon"), F.col("r_lat"), F.col("r_lon")), 2)
        for radius, reached in linked:
            out = out.unionByName(_within(reached, reservoirs, radius, "inner").select(
                *town, F.lit(int(radius)).alias("radius_km"), "reservoir", distance.alias("distance_km")))
        return out
    empty = F.array().cast("array<struct<reservoir:string,distance_km:double>>")
    out = waiting.select(*town, F.lit(None).cast("int").alias("radius_km"), F.lit(0).alias("n_reservoirs"), empty.alias("reservoirs"))
    for radius, reached in linked:
        # The reservoirs around each cell are gathered in one row, which its towns then read.
        around = (_cells_around(reservoirs.select("reservoir", "lat", "lon", "zone"), radius).groupBy("zone", "_cell")
                  .agg(F.collect_list(F.struct("reservoir", "lat", "lon")).alias("_around")))
        measured = F.transform("_around", lambda r: F.struct(
            haversine_km(F.col("lat"), F.col("lon"), r["lat"], r["lon"]).alias("distance_km"), r["reservoir"].alias("reservoir")))
        near = F.sort_array(F.filter(measured, lambda p: p["distance_km"] <= radius))
        pairs = F.transform(near, lambda p: F.struct(p["reservoir"].alias("reservoir"), F.round(p["distance_km"], 2).alias("distance_km")))
        out = out.unionByName(_placed(reached, radius).repartition(_tasks(reached), "zone", "_cell").join(around, ["zone", "_cell"])
                              .select(*town, F.lit(int(radius)).alias("radius_km"), pairs.alias("reservoirs"))
                              .withColumn("n_reservoirs", F.size("reservoirs")))
    return out


def _occupied_cells(right: DataFrame, match_cols: Sequence[str], side: float) -> DataFrame:
    """Every occupied cell of a grid: its parent (four times as wide), its number of points and the box around them."""
    axes = dict(zip("xyz", unit_vector(F.col("r_lat"), F.col("r_lon"))))
    placed = right.select(*match_cols, *(v.alias(f"_{a}") for a, v in axes.items()),
                          grid_cell(F.col("r_lat"), F.col("r_lon"), SPLIT * side).alias("_parent"),
                          grid_cell(F.col("r_lat"), F.col("r_lon"), side).alias("_cell"))
    return placed.groupBy(*match_cols, "_parent", "_cell").agg(
        F.count(F.lit(1)).alias("_n"), *(F.min(f"_{a}").alias(f"_{a}_lo") for a in axes), *(F.max(f"_{a}").alias(f"_{a}_hi") for a in axes))


def nearest_neighbours(left: DataFrame, right: DataFrame, k: int, left_keys: Sequence[str],
                       right_key: str, match_cols: Sequence[str] = ()) -> DataFrame:
    """The ``min(k, candidates)`` nearest right points of every left point, no distance cap.

    ``left``: left_keys (unique), lat, lon (+ match_cols). ``right``: right_key, r_lat, r_lon
    (+ match_cols and payload columns). Returns one row per (left point, neighbour)
    with ``distance_km`` and ``nn_rank`` (1 = nearest; ties by ``right_key``).
    Points without coordinates take no part.

    The search goes down a hierarchy of grids. The number of points in each cell and the box
    around them bound the distance of a left point's k-th neighbour from above; cells that
    lie wholly beyond that bound are dropped, the others are split, until all that are left
    hold few points. So a point far from everything meets a few cells at the near edge, and
    one in a dense region only its surroundings. Each level is written to the shared
    checkpoint folder.
    """
    keys, match = list(left_keys), list(match_cols)
    located = materialize(right.where(F.col("r_lat").isNotNull() & F.col("r_lon").isNotNull()), "knn-right")
    axes = dict(zip("xyz", unit_vector(F.col("lat"), F.col("lon"))))
    # The widest grid has eight cells, one for each octant.
    octants = F.array(*(F.struct(*(F.lit(i).alias(c) for i, c in zip(cell, ("cx", "cy", "cz")))) for cell in itertools.product((-1, 0), repeat=3)))
    open_cells = left.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).withColumn("_parent", F.explode(octants))
    side = 1.0
    while True:
        met = open_cells.join(_occupied_cells(located, match, side), [*match, "_parent"])
        nearest = sum(F.pow(F.greatest(F.col(f"_{a}_lo") - v, v - F.col(f"_{a}_hi"), F.lit(0.0)), 2) for a, v in axes.items())
        farthest = sum(F.pow(F.greatest(v - F.col(f"_{a}_lo"), F.col(f"_{a}_hi") - v), 2) for a, v in axes.items())
        of_point = Window.partitionBy(*keys)
        within = F.sum("_n").over(of_point.orderBy("_farthest", "_cell").rowsBetween(Window.unboundedPreceding, Window.currentRow))
        bounded = (met.withColumn("_nearest", F.sqrt(nearest)).withColumn("_farthest", F.sqrt(farthest)).withColumn("_within", within)
                   .withColumn("_bound", F.min(F.when(F.col("_within") >= k, F.col("_farthest"))).over(of_point)))
        kept = bounded.where(F.col("_bound").isNull() | (F.col("_nearest") <= F.col("_bound") + ROUNDING))
        kept = materialize(kept.select(*left.columns, "_cell", "_n"), "knn-cells")
        fullest = kept.agg(F.max("_n")).first()[0] or 0
        if fullest <= FEW_POINTS or side <= FINEST_SIDE:
            break
        open_cells = kept.drop("_n").withColumnRenamed("_cell", "_parent")
        side /= SPLIT
    pairs = kept.drop("_n").join(located.withColumn("_cell", grid_cell(F.col("r_lat"), F.col("r_lon"), side)), [*match, "_cell"]).drop("_cell")
    pairs = pairs.withColumn("distance_km", haversine_km(F.col("lat"), F.col("lon"), F.col("r_lat"), F.col("r_lon")))
    order = Window.partitionBy(*keys).orderBy(F.col("distance_km"), F.col(right_key))
    return materialize(pairs.withColumn("nn_rank", F.row_number().over(order)).where(F.col("nn_rank") <= k), "knn")


def reservoir_points(level_names: DataFrame, cache: DataFrame) -> DataFrame:
    """Coordinates and zone of every distinct reservoir name, from the cache (exact name match)."""
    names = level_names.select("reservoir").where(F.col("reservoir").isNotNull()).distinct()
    coords = cache.select(F.col("name").alias("reservoir"), "lat", "lon")
    return with_zone(names.join(coords, "reservoir", "left"))
