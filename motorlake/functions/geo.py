"""Geospatial distance functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(origin: Column, target: Column) -> Column:
    """Return the haversine distance between two ``lat``/``lon`` structs given in degrees, or null if either is null."""
    lat_term = F.sin(F.radians(target["lat"] - origin["lat"]) / 2) ** 2
    lon_term = F.sin(F.radians(target["lon"] - origin["lon"]) / 2) ** 2
    haversine = (
        lat_term
        + F.cos(F.radians(origin["lat"])) * F.cos(F.radians(target["lat"])) * lon_term
    )
    clamped = F.greatest(F.lit(0.0), F.least(F.lit(1.0), haversine))
    return F.when(
        origin.isNotNull() & target.isNotNull(),
        2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clamped)),
    )
