"""Geospatial expressions on a spherical Earth model. Coordinates are in decimal degrees."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    cos,
    floor,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

EARTH_RADIUS_MILES = 3958.8


def is_position(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Check whether both coordinates are numbers within their valid ranges. Never returns null."""
    return coalesce(
        col(latitude).between(-90, 90) & col(longitude).between(-180, 180), lit(False)
    )


def great_circle_miles(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Compute the haversine distance between two points in miles."""
    sin_half_dlat = sin(radians(col(lat_b) - col(lat_a)) / 2)
    sin_half_dlon = sin(radians(col(lon_b) - col(lon_a)) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlon * sin_half_dlon
    )
    return (
        2
        * EARTH_RADIUS_MILES
        * asin(when(haversine > 1, 1.0).otherwise(sqrt(haversine)))
    )


def unit_vector(latitude: str, longitude: str) -> list[Column]:
    """Convert latitude and longitude to Cartesian coordinates on the unit sphere."""
    lat = radians(latitude)
    lon = radians(longitude)
    return [cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)]


def spatial_grid_cell(
    latitude: str, longitude: str, cell_size_miles: float
) -> list[Column]:
    """Return a point's cell indices in a 3D grid with an edge length of `cell_size_miles`.

    Points at most `cell_size_miles` apart fall in the same or adjacent cells, even at the poles and the date line.
    """
    return [
        floor(axis * (EARTH_RADIUS_MILES / cell_size_miles))
        for axis in unit_vector(latitude, longitude)
    ]
