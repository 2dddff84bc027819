"""Geospatial distance and grid functions. Coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    floor,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

from riskloom.functions.numbers import round_to_hundredths

EARTH_RADIUS_KM = 6371.0

LatLon = tuple[Column, Column]


def great_circle_km(start: LatLon, end: LatLon) -> Column:
    """Return the haversine distance in km between (lat, lon) points; null if any input is null."""
    (start_lat, start_lon), (end_lat, end_lon) = start, end
    lon_scale = cos(radians(start_lat)) * cos(radians(end_lat))
    hav_angle = _haversine(end_lat - start_lat) + lon_scale * _haversine(
        end_lon - start_lon
    )
    # Floating-point error can push the haversine just outside [0, 1], which would produce NaN.
    clamped = least(greatest(hav_angle, lit(0.0)), lit(1.0))
    has_coordinates = (start_lat + start_lon + end_lat + end_lon).isNotNull()
    return when(has_coordinates, asin(sqrt(clamped)) * (2 * EARTH_RADIUS_KM))


def home_to_merchant_km() -> Column:
    """Return the distance in km from the cardholder's home to the merchant, or null if unknown."""
    return great_circle_km(
        (col("lat"), col("lon")), (col("merch_lat"), col("merch_long"))
    )


def snap_to_grid(degrees: Column) -> Column:
    """Snap a coordinate to the nearest 0.01 degrees (about 1 km)."""
    # Adding zero normalizes -0.0 to 0.0.
    return round_to_hundredths(degrees) / 100 + 0.0


def tile_index(degrees: Column) -> Column:
    """Return the index of the 0.1-degree map tile containing the coordinate."""
    return floor(degrees * 10).cast("int")


def _haversine(degrees: Column) -> Column:
    return F.pow(sin(radians(degrees) / 2), 2)
