"""Great-circle distance and a metric grid, as native Spark expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
EARTH_RADIUS_M = 6371000.0


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Haversine distance in km; NULL if any coordinate is NULL.

    The ``asin`` argument is capped at 1 with ``when`` rather than ``least``,
    because ``least`` skips NULL and would turn a missing point into half the
    planet's circumference.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = F.radians(lat2 - lat1)
    dlng = F.radians(lng2 - lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    root = F.sqrt(a)
    capped = F.when(root > 1.0, F.lit(1.0)).otherwise(root)
    return F.lit(2.0 * EARTH_RADIUS_KM) * F.asin(capped)


def haversine_km_sql(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    """SQL text of :func:`haversine_km` over four column names."""
    a1, o1, a2, o2 = (f"`{c}`" for c in (lat1, lng1, lat2, lng2))
    a = (f"(pow(sin(radians({a2} - {a1}) / 2.0D), 2.0D) + cos(radians({a1})) * cos(radians({a2})) "
         f"* pow(sin(radians({o2} - {o1}) / 2.0D), 2.0D))")
    return f"{2.0 * EARTH_RADIUS_KM}D * asin(CASE WHEN sqrt({a}) > 1.0D THEN 1.0D ELSE sqrt({a}) END)"


def grid_cell(lat: Column, lng: Column, cell_m: float, ref_lat: float) -> tuple[Column, Column]:
    """Equirectangular projection to metres, binned into square cells."""
    x = F.lit(EARTH_RADIUS_M) * F.radians(lng) * F.lit(math.cos(math.radians(ref_lat)))
    y = F.lit(EARTH_RADIUS_M) * F.radians(lat)
    return F.floor(x / F.lit(float(cell_m))), F.floor(y / F.lit(float(cell_m)))
