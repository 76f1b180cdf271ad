"""Spherical geometry as Column expressions.

Distances are great-circle (haversine) on a sphere of radius 6371 km. For
distance joins, points are mapped to the unit sphere and bucketed into cubic
cells; two points within chord ``c`` of each other always sit in neighbouring
cells when the cell side is ``c``, which turns a range join into an equi-join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from hydrorank.functions.constants import DEFAULT_ZONE, EARTH_RADIUS_KM, ZONES


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2)
    # Rounding can push h a hair above 1 for antipodal points; NULL stays NULL.
    return F.lit(2 * radius_km) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def assign_zone(lat: Column, lon: Column, zones=ZONES, default: str = DEFAULT_ZONE) -> Column:
    """First zone whose box holds the point (edges inclusive), else the default.

    A missing coordinate fails every test and lands in the default zone.
    """
    expr = None
    for name, (lat_lo, lat_hi), (lon_lo, lon_hi) in zones:
        cond = lat.between(lat_lo, lat_hi) & lon.between(lon_lo, lon_hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    if expr is None:
        return F.lit(default)
    return F.coalesce(expr.otherwise(F.lit(default)), F.lit(default))


def chord_for_km(distance_km: float, radius_km: float = EARTH_RADIUS_KM) -> float:
    """Chord length on the unit sphere of a great-circle distance."""
    angle = min(distance_km / radius_km, math.pi)
    return 2.0 * math.sin(angle / 2.0)


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Cartesian coordinates of a point on the unit sphere."""
    phi = F.radians(lat)
    lam = F.radians(lon)
    return F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)


def grid_cell(lat: Column, lon: Column, cell: float) -> Column:
    """Struct of integer cell indexes of a point on the unit sphere."""
    x, y, z = unit_vector(lat, lon)
    return F.struct(
        F.floor(x / cell).cast("int").alias("cx"),
        F.floor(y / cell).cast("int").alias("cy"),
        F.floor(z / cell).cast("int").alias("cz"),
    )


def neighbour_cells(lat: Column, lon: Column, cell: float) -> Column:
    """Array of the 27 cells around (and including) a point's cell."""
    x, y, z = unit_vector(lat, lon)
    cx, cy, cz = (F.floor(v / cell).cast("int") for v in (x, y, z))
    offsets = F.array(*(F.lit(d) for d in (-1, 0, 1)))
    return F.flatten(F.transform(offsets, lambda dx: F.flatten(F.transform(
        offsets, lambda dy: F.transform(
            offsets, lambda dz: F.struct((cx + dx).alias("cx"), (cy + dy).alias("cy"), (cz + dz).alias("cz")))))))
