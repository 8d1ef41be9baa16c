"""Republishing decoded events as broker records, for replay or for another cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streetlake.plans.common import FEEDS, configure, records
from streetlake.sources.decode import stored_rows
from streetlake.sources.encode import encode


def feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows of all five feeds encoded as keyed JSON records for their topics."""
    configure(spark)
    out = None
    for f in FEEDS:
        enc = encode(stored_rows(records(spark, tables_dir, f.name), f), f)
        out = enc if out is None else out.unionByName(enc)
    return out


def publish_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One (topic, key, value) record per stored row with an id; copies stay."""
    return feed_records(spark, tables_dir)
