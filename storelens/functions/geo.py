"""Great-circle distance and proximity bands as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storelens.functions.parsing import as_col

# Mean Earth radius used by the distance formula, in kilometres.
EARTH_RADIUS_KM = 6371.0

# Proximity bands: (upper bound in km, score); a distance on a bound takes the higher score.
DISTANCE_BANDS = ((10.0, 5), (20.0, 4), (30.0, 3), (40.0, 2))


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Haversine distance in kilometres between two points given in degrees.

    ``a`` is clamped to 1 so rounding never takes ``sqrt(1 - a)`` below zero;
    the clamp is applied only to a non-NULL ``a`` because ``least`` skips NULLs.
    NULL in any coordinate gives NULL.
    """
    lat1, lon1, lat2, lon2 = (as_col(x) for x in (lat1, lon1, lat2, lon2))
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(dlon / 2), 2
    )
    a = F.when(a.isNotNull(), F.least(a, F.lit(1.0)))
    return 2 * EARTH_RADIUS_KM * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def distance_score(distance: str | Column) -> Column:
    """1-5 proximity band of a distance in km; NULL distance gives NULL."""
    d = as_col(distance)
    expr = None
    for bound, score in DISTANCE_BANDS:
        expr = (F.when(d <= bound, score) if expr is None else expr.when(d <= bound, score))
    return F.when(d.isNotNull(), expr.otherwise(1)).cast("int")
