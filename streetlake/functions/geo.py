"""Coordinates: split the wire's location text, format it back, great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _pieces(location: Column) -> Column:
    return F.split(F.translate(location, "()", ""), ",")


def _number(piece: Column) -> Column:
    # A cast alone also reads "NaN", "1d" and hexadecimal; try_cast keeps one unreadable piece from
    # failing the job under ANSI mode.
    piece = F.trim(piece)
    return F.when(piece.rlike(DECIMAL_PATTERN), piece.try_cast("double"))


def latitude_of(location: Column) -> Column:
    """First piece of the location text as a double: parentheses removed, split on commas, trimmed."""
    return _number(F.get(_pieces(location), 0))


def longitude_of(location: Column) -> Column:
    """Second piece of the location text as a double; NULL when missing or unreadable."""
    return _number(F.get(_pieces(location), 1))


def split_location(location: Column) -> list[Column]:
    """``[latitude, longitude]`` columns from ``"(lat, lon)"``; pieces after the second are ignored."""
    return [latitude_of(location).alias("latitude"), longitude_of(location).alias("longitude")]


def format_location(latitude: Column, longitude: Column) -> Column:
    """``"(lat, lon)"`` with exactly six decimals each; NULL unless both are present."""
    return F.when(
        latitude.isNotNull() & longitude.isNotNull(),
        F.format_string("(%.6f, %.6f)", latitude, longitude),
    )


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance on a sphere, by the haversine formula."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    # Clamp rounding overshoot above 1; NULL inputs stay NULL (least() would skip them).
    clamped = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(clamped))
