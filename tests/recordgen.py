"""Small broker-record tables for streaming tests, written as Parquet folders."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetlake.sources.records import RECORD_SCHEMA

TABLES = {"vehicle": "vehicle_records", "gps": "gps_records", "traffic": "traffic_records",
          "weather": "weather_records", "emergency": "emergency_records"}
TOPICS = {"vehicle": "vehicle_data", "gps": "gsp_data", "traffic": "traffic_data",
          "weather": "weather_data", "emergency": "emergency_data"}


def write_table(df: DataFrame, tables_dir: str, feed: str) -> None:
    """Append records to ``<tables_dir>/<table>.parquet/`` as one file (a stream can watch the folder)."""
    df.coalesce(1).write.mode("append").parquet(f"{tables_dir}/{TABLES[feed]}.parquet")


def split_by_record_time(spark: SparkSession, source_dir: str, feed: str, tables_dir: str, parts: int) -> list:
    """Copy a record table into ``parts`` record-time slices; returns a writer per slice."""
    src = spark.read.parquet(f"{source_dir}/{TABLES[feed]}.parquet")
    us = src.withColumn("_us", F.unix_micros("timestamp"))
    qs = us.approxQuantile("_us", [i / parts for i in range(1, parts)], 0.0)
    bounds = [None] + qs + [None]
    writers = []
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("_us") > lo)
        if hi is not None:
            cond = cond & (F.col("_us") <= hi)
        part = us.where(cond).drop("_us")
        writers.append(lambda p=part: write_table(p, tables_dir, feed))
    return writers


def event_records(spark: SparkSession, feed: str, events: list[dict], start_offset: int = 0) -> DataFrame:
    """Records for hand-written events (key = id); record time = event time + 1 s (or a fixed time)."""
    rows = []
    for i, e in enumerate(events):
        ts = e.get("timestamp")
        rt = (dt.datetime.fromisoformat(ts) + dt.timedelta(seconds=1)) if ts else dt.datetime(2026, 3, 2, 12)
        rows.append((e["id"].encode(), json.dumps(e).encode(), TOPICS[feed], 0, start_offset + i, rt, 0))
    return spark.createDataFrame(rows, RECORD_SCHEMA)
