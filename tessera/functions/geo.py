"""Great-circle distance as a native expression."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Earth radius in miles used by the distance searches.
EARTH_RADIUS_MILES = 3959.0


def haversine_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in miles between two points given in degrees.

    ``a`` is clamped to ``[0, 1]`` so rounding at antipodal points yields
    ``radius * pi`` instead of NaN. NULL in any coordinate gives NULL.
    """
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = (F.pow(F.sin(dphi / 2), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlmb / 2), 2))
    a = F.when(a > 1.0, F.lit(1.0)).when(a < 0.0, F.lit(0.0)).otherwise(a)
    return F.lit(EARTH_RADIUS_MILES) * 2 * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def unit_vector(lat: Column, lon: Column) -> list[Column]:
    """Cartesian coordinates of a point on the unit sphere."""
    phi, lmb = F.radians(lat), F.radians(lon)
    return [F.cos(phi) * F.cos(lmb), F.cos(phi) * F.sin(lmb), F.sin(phi)]


def chord_for_miles(miles: float) -> float:
    """Unit-sphere chord length of a great-circle distance in miles."""
    return 2.0 * math.sin(min(miles / EARTH_RADIUS_MILES, math.pi) / 2.0)
