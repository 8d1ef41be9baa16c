"""Shared loading for the batch jobs."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from streetlake.session import configure
from streetlake.sources.decode import decode
from streetlake.sources.feeds import FEEDS, LOCATION_FEEDS, feed
from streetlake.sources.records import read_records

__all__ = ["rows", "records", "FEEDS", "LOCATION_FEEDS", "feed", "configure"]


def records(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Raw broker records of one feed."""
    configure(spark)
    return read_records(spark, tables_dir, feed(name))


def rows(spark: SparkSession, tables_dir: str, name: str, *, keep=("topic", "partition", "offset"),
         coordinates: bool = True, location: bool = False, fields: Collection[str] | None = None) -> DataFrame:
    """Decoded rows of one feed (see ``streetlake.sources.decode.decode``)."""
    configure(spark)
    f = feed(name)
    return decode(read_records(spark, tables_dir, f), f, keep=keep,
                  coordinates=coordinates, location=location, fields=fields)
