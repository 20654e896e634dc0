"""Geometry as Spark column expressions: great-circle distance and point-in-polygon.

Polygons are `rings: array<array<struct<lon double, lat double>>>`; the first ring is the outer boundary
and the others are holes.  Every ring is closed (its last point repeats the first).  Containment uses the
even-odd rule with straight edges in lon/lat degrees.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371000.0


def haversine_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance in metres on a sphere of radius 6,371,000 m."""
    pa, pb = F.radians(lat_a), F.radians(lat_b)
    dphi = F.radians(lat_b - lat_a)
    dlmb = F.radians(lon_b - lon_a)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(pa) * F.cos(pb) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0 * EARTH_RADIUS_M) * F.atan2(F.sqrt(h), F.sqrt(F.lit(1.0) - h))


def odd_crossings(edges: Column, lon: Column, lat: Column) -> Column:
    """Whether a ray from (lon, lat) towards +lon crosses an odd number of `edges`: the point is inside their ring."""
    def crosses(e: Column) -> Column:
        straddles = (e["ay"] > lat) != (e["by"] > lat)
        return straddles & (lon < e["ax"] + (lat - e["ay"]) * (e["bx"] - e["ax"]) / (e["by"] - e["ay"]))

    return F.aggregate(edges, F.lit(0), lambda total, e: total + F.when(crosses(e), 1).otherwise(0)) % 2 == 1
