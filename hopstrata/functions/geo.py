"""Coordinates and distances on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    coalesce,
    cos,
    floor,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

EARTH_RADIUS_KM = 6371.0


def parse_decimal(text: Column) -> Column:
    """Parse text like ``-12.50`` as a double; null for padding, commas, exponents or ``nan``."""
    return when(text.rlike(r"\A-?[0-9]+(?:\.[0-9]+)?\z"), text.try_cast("double"))


def is_valid_position(longitude: Column, latitude: Column) -> Column:
    """Check that coordinates are in range and not (0, 0), the upstream sentinel for "unknown"."""
    in_range = (F.abs(longitude) <= 180) & (F.abs(latitude) <= 90)
    return coalesce(in_range & ((longitude != 0) | (latitude != 0)), lit(False))


def distance_km(
    longitude_a: Column, latitude_a: Column, longitude_b: Column, latitude_b: Column
) -> Column:
    """Compute great-circle distance by the haversine formula, which is stable for close points."""
    sin_half_dlat = sin(radians(latitude_b - latitude_a) / 2)
    sin_half_dlon = sin(radians(longitude_b - longitude_a) / 2)
    cos_lat_product = cos(radians(latitude_a)) * cos(radians(latitude_b))
    haversine = (
        sin_half_dlat * sin_half_dlat + cos_lat_product * sin_half_dlon * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_KM * atan2(sqrt(haversine), sqrt(F.abs(1 - haversine)))


def unit_vector(longitude: Column, latitude: Column) -> dict[str, Column]:
    """Convert to ``x``, ``y`` and ``z`` on the unit sphere, avoiding antimeridian wraparound."""
    lon = radians(longitude)
    lat = radians(latitude)
    return {"x": cos(lat) * cos(lon), "y": cos(lat) * sin(lon), "z": sin(lat)}


def grid_index(degrees: Column, cells_per_degree: float | Column) -> Column:
    """Return the index of the grid cell that contains a coordinate."""
    return floor(degrees * cells_per_degree).cast("int")
