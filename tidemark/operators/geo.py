"""Positions on the globe."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_KM = 6371.0
DEGREES = r"^-?[0-9]+(\.[0-9]+)?\z"


def fix(lng: Column, lat: Column) -> Column:
    """``lng, lat`` in degrees from text; null unless both are plain numbers other than zero."""
    degrees = [F.when(c.rlike(DEGREES), c.try_cast("double")) for c in (lng, lat)]
    return F.when((degrees[0] != 0) & (degrees[1] != 0), F.struct(degrees[0].alias("lng"), degrees[1].alias("lat")))


def distance_km(a: Column, b: Column) -> Column:
    """Great-circle distance of two fixes on a sphere."""
    half = lambda x: F.pow(F.sin(F.radians(x) / 2), 2)
    chord = half(b["lat"] - a["lat"]) + F.cos(F.radians(a["lat"])) * F.cos(F.radians(b["lat"])) * half(b["lng"] - a["lng"])
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(F.greatest(chord, F.lit(0.0)), F.lit(1.0))))
