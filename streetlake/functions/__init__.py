"""Column expressions shared by the feeds, operators and jobs."""

from streetlake.functions.text import (
    is_json_object,
    json_whitespace_trim,
    looks_like_object,
    strict_timestamp,
    utf8_text,
)
from streetlake.functions.geo import (
    EARTH_RADIUS_KM,
    format_location,
    haversine_km,
    latitude_of,
    longitude_of,
    split_location,
)
from streetlake.functions.timecols import hour_of, day_of, minute_of, seconds_between

__all__ = [
    "is_json_object",
    "json_whitespace_trim",
    "looks_like_object",
    "strict_timestamp",
    "utf8_text",
    "EARTH_RADIUS_KM",
    "format_location",
    "haversine_km",
    "latitude_of",
    "longitude_of",
    "split_location",
    "hour_of",
    "day_of",
    "minute_of",
    "seconds_between",
]
