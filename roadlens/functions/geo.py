"""Geospatial helpers that assume a spherical Earth and coordinates in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, cos, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates() -> Column:
    """Check whether ``latitude`` and ``longitude`` are non-null and in range. Never returns null.

    The crash service uses sentinel values such as 99.9999 and 999.9999 for unknown locations.
    """
    in_range = col("latitude").between(-90, 90) & col("longitude").between(-180, 180)
    return col("latitude").isNotNull() & col("longitude").isNotNull() & in_range


def haversine_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Return the haversine distance between two points in kilometres."""
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    lon_term = (
        F.pow(sin(radians(lon_b - lon_a) / 2), 2)
        * cos(radians(lat_a))
        * cos(radians(lat_b))
    )
    half_chord = sqrt(lat_term + lon_term)
    return 2 * EARTH_RADIUS_KM * asin(when(half_chord > 1, 1.0).otherwise(half_chord))


def cartesian_km(latitude: Column, longitude: Column) -> list[Column]:
    """Convert to Earth-centred x, y and z coordinates, avoiding edge cases at the poles and the antimeridian."""
    lat = radians(latitude)
    lon = radians(longitude)
    axis_distance_km = EARTH_RADIUS_KM * cos(lat)
    return [
        axis_distance_km * cos(lon),
        axis_distance_km * sin(lon),
        EARTH_RADIUS_KM * sin(lat),
    ]
