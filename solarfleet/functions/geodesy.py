"""Short-range geodesy on the WGS84 ellipsoid as column expressions.

For points within a few kilometres, Gauss's mid-latitude formulas give the forward
bearing and the geodesic length to well under a centimetre, with no iterative solver.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WGS84_A = 6378137.0
WGS84_E2 = 0.00669437999014
METRES_PER_DEGREE = 111111.0


def local_offsets(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> tuple[Column, Column, Column]:
    """East and north offsets in metres at the mean latitude, and the mean latitude in radians."""
    phi = F.radians((lat1 + lat2) / F.lit(2.0))
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    w = F.lit(1.0) - F.lit(WGS84_E2) * F.pow(F.sin(phi), 2)
    east = F.lit(WGS84_A) * F.cos(phi) * dlon / F.sqrt(w)
    north = F.lit(WGS84_A * (1.0 - WGS84_E2)) * dlat / F.pow(w, 1.5)
    return east, north, phi


def geodesic_distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    east, north, _ = local_offsets(lat1, lon1, lat2, lon2)
    return F.hypot(east, north)


def forward_bearing(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Bearing at the first point, degrees clockwise from north in [0, 360).

    The mean azimuth of the line less half the meridian convergence between the ends.
    """
    east, north, phi = local_offsets(lat1, lon1, lat2, lon2)
    dlon = F.radians(lon2 - lon1)
    bearing = F.atan2(east, north) - dlon * F.sin(phi) / F.lit(2.0)
    return F.pmod(F.degrees(bearing), F.lit(360.0))
