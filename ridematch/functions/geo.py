"""Geometry as plain columns: points are (lon, lat) doubles, road shapes arrays of such structs.

Planar distances are in degrees, the unit the matcher ranks drivers in; haversine distances are
in metres. Everything is a built-in expression (no Python per row).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used for great-circle distances.
EARTH_RADIUS_M = 6371008.8


def planar_distance(ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    """Euclidean distance in degrees: sqrt(dx*dx + dy*dy)."""
    dx = ax - bx
    dy = ay - by
    return F.sqrt(dx * dx + dy * dy)


def haversine_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    p1 = F.radians(lat1)
    p2 = F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def wkt_point(lon: Column, lat: Column, srid: int = 4326) -> Column:
    """Extended WKT point text ``SRID=4326;POINT(lon lat)``, longitude first."""
    return F.concat(F.lit(f"SRID={srid};POINT("), lon.cast("string"), F.lit(" "), lat.cast("string"), F.lit(")"))


def parse_wkt_point(text: Column) -> Column:
    """Inverse of :func:`wkt_point`: a (lon, lat) struct."""
    inner = F.regexp_extract(text, r"POINT\(([^ ]+) ([^)]+)\)", 0)
    lon = F.regexp_extract(text, r"POINT\(([^ ]+) ", 1).cast("double")
    lat = F.regexp_extract(text, r" ([^ )]+)\)$", 1).cast("double")
    return F.when(inner != "", F.struct(lon.alias("lon"), lat.alias("lat")))
