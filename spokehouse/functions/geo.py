"""Geospatial helpers. Positions are structs of latitude and longitude in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
COORDINATE_DECIMALS = 6


def position(latitude: Column, longitude: Column) -> Column:
    """Build the position struct used by the other functions in this module."""
    return F.struct(latitude.alias("latitude"), longitude.alias("longitude"))


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Return whether latitude and longitude are within their valid ranges (inclusive)."""
    return (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)


def round_coordinate(degrees: Column) -> Column:
    """Round a coordinate to six decimal places (about 10 cm)."""
    return F.round(degrees, COORDINATE_DECIMALS)


def great_circle_km(a: Column, b: Column) -> Column:
    """Return the haversine distance between two positions in km, or null if either is null."""
    sin_half_dlat = F.sin(F.radians(b.latitude - a.latitude) / 2)
    sin_half_dlon = F.sin(F.radians(b.longitude - a.longitude) / 2)
    haversine = (
        sin_half_dlat**2
        + F.cos(F.radians(a.latitude)) * F.cos(F.radians(b.latitude)) * sin_half_dlon**2
    )
    return (
        2 * EARTH_RADIUS_KM * F.atan2(F.sqrt(haversine), F.sqrt(F.abs(1 - haversine)))
    )


def unit_vector(point: Column) -> Column:
    """Convert a position to an (x, y, z) unit vector struct, avoiding edge cases at the poles and the antimeridian."""
    latitude = F.radians(point.latitude)
    longitude = F.radians(point.longitude)
    return F.struct(
        (F.cos(latitude) * F.cos(longitude)).alias("x"),
        (F.cos(latitude) * F.sin(longitude)).alias("y"),
        F.sin(latitude).alias("z"),
    )
