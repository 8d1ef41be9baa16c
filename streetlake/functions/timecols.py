"""Time buckets (UTC session) and exact differences in seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_of(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def minute_of(ts: Column) -> Column:
    return F.date_trunc("minute", ts)


def day_of(ts: Column) -> Column:
    return F.to_date(ts)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, microseconds as the fraction."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
