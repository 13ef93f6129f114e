"""Coordinate predicates and great-circle distance as JVM-side expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in kilometres used for haversine distances.
EARTH_RADIUS_KM = 6371.0088

# Great-circle length of one degree of arc, in kilometres.
KM_PER_DEGREE = EARTH_RADIUS_KM * math.pi / 180.0


def usable(lat: str = "latitude", lon: str = "longitude") -> Column:
    """Both coordinates present, in range, and not the (0, 0) placeholder."""
    la, lo = F.col(lat), F.col(lon)
    return (
        la.isNotNull()
        & lo.isNotNull()
        & la.between(-90.0, 90.0)
        & lo.between(-180.0, 180.0)
        & ~((la == 0.0) & (lo == 0.0))
    )


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in kilometres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))
