"""Geospatial expressions for coordinates in decimal degrees, assuming a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tractwise.functions import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates(
    lat: ColumnOrName = "lat", lon: ColumnOrName = "lon"
) -> Column:
    """Check that latitude and longitude are both non-null and in range."""
    return as_column(lat).between(-90, 90) & as_column(lon).between(-180, 180)


def distance_km(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Compute the great-circle distance in kilometres using the haversine formula."""

    def haversine(start: ColumnOrName, end: ColumnOrName) -> Column:
        return F.pow(F.sin(F.radians(as_column(end) - as_column(start)) / 2), 2)

    cos_lat_product = F.cos(F.radians(lat1)) * F.cos(F.radians(lat2))
    half_chord = F.sqrt(haversine(lat1, lat2) + cos_lat_product * haversine(lon1, lon2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(half_chord, F.lit(1.0)))


def to_cartesian_km(
    lat: ColumnOrName = "lat", lon: ColumnOrName = "lon"
) -> list[Column]:
    """Convert latitude and longitude to Earth-centred x, y and z coordinates in kilometres."""
    lat, lon = F.radians(lat), F.radians(lon)
    xy_radius = F.cos(lat) * EARTH_RADIUS_KM
    return [
        xy_radius * F.cos(lon),
        xy_radius * F.sin(lon),
        F.sin(lat) * EARTH_RADIUS_KM,
    ]
