"""Great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Haversine distance in km; NULL if any input is NULL.

    The haversine term is clamped to [0, 1] with ``when`` (not ``least``,
    which would skip a NULL and turn a missing point into half the globe).
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    a = F.pow(F.sin((p2 - p1) / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(
        F.sin((F.radians(lng2) - F.radians(lng1)) / 2), 2
    )
    a = F.when(a > 1, F.lit(1.0)).when(a < 0, F.lit(0.0)).otherwise(a)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column, places: int = 2) -> Column:
    """:func:`great_circle_km` rounded half away from zero."""
    km = great_circle_km(lat1, lng1, lat2, lng2)
    return F.round(km.cast("decimal(38,12)"), places).cast(f"decimal(18,{places})")
