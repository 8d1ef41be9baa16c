"""Encoding typed feed rows back into keyed JSON broker records (the inverse of decoding)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetlake.functions.geo import format_location
from streetlake.sources.feeds import Feed

# Event time is written with all six fraction digits so that decoding gives back
# the same microsecond; NULL fields are left out of the object.
JSON_WRITE_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "ignoreNullFields": "true"}


def encode(stored: DataFrame, feed: Feed) -> DataFrame:
    """Stored rows of ``feed`` as (topic, key, value) records, keyed by event id.

    The value holds the declared fields in declared order; ``location`` is
    rebuilt as "(lat, lon)" with six decimals and left out unless both
    coordinates are present. Rows without an id are not published.
    """
    fields = []
    for name, _ in feed.fields:
        if name == "location":
            fields.append(format_location(F.col("latitude"), F.col("longitude")).alias("location"))
        else:
            fields.append(F.col(name))
    value = F.to_json(F.struct(*fields), JSON_WRITE_OPTIONS)
    return stored.where(F.col("id").isNotNull()).select(
        F.lit(feed.topic).alias("topic"), F.col("id").alias("key"), value.alias("value"))
