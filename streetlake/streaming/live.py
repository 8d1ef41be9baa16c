"""Live reports from the streams: per-minute dashboard, sliding speeds, feed health.

Each is an event-time (or record-time) window aggregate with a 2-minute
watermark in append mode: a window is written once, after the watermark passes
its end, and rows arriving behind the watermark are dropped. Aggregation state
lives in the checkpoint, so a restart resumes with the open windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetlake.functions.text import is_json_object, utf8_text
from streetlake.session import configure, new_run_dir
from streetlake.sources.decode import decode
from streetlake.sources.feeds import FEEDS, feed
from streetlake.sources.records import FileSource, read_record_stream
from streetlake.streaming.closing import InputEnd, land_to_end
from streetlake.streaming.lake import TWO_MINUTES, Lake


def vehicle_speeds(spark: SparkSession, source) -> DataFrame:
    """The vehicle stream's ``deviceId, timestamp, speed``."""
    f = feed("vehicle")
    return decode(read_record_stream(spark, source, f), f, keep=(), coordinates=False).select(
        "deviceId", "timestamp", "speed")


def minute_metrics(vehicle: DataFrame, watermark: str = TWO_MINUTES) -> DataFrame:
    """Readings, distinct devices and average speed per one-minute event-time window.

    Distinct devices need two stages: (window, device) first, then the window,
    whose event time is the end of the first stage's window.
    """
    v = vehicle.where(F.col("timestamp").isNotNull()).withWatermark("timestamp", watermark)
    per_device = v.groupBy(F.window("timestamp", "1 minute").alias("w"), "deviceId").agg(
        F.count(F.lit(1)).alias("n"), F.sum("speed").alias("s"), F.count("speed").alias("c"),
        F.max("_end").alias("_end"))
    per_window = per_device.groupBy(F.window(F.window_time("w"), "1 minute").alias("w")).agg(
        F.sum("n").alias("readings"), F.count("deviceId").alias("devices"),
        (F.sum("s") / F.sum("c")).alias("avg_speed"), F.max("_end").alias("_end"))
    return per_window.where(~F.col("_end")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        F.col("readings").cast("bigint").alias("readings"), F.col("devices").cast("bigint").alias("devices"),
        "avg_speed")


def sliding_speeds(vehicle: DataFrame, watermark: str = TWO_MINUTES,
                   length: str = "5 minutes", slide: str = "1 minute") -> DataFrame:
    """Per device, readings, average and top speed over sliding event-time windows."""
    v = (vehicle.where((F.col("deviceId").isNotNull() & F.col("speed").isNotNull()) | F.col("_end"))
         .where(F.col("timestamp").isNotNull()).withWatermark("timestamp", watermark))
    g = v.groupBy("deviceId", F.window("timestamp", length, slide).alias("w")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("speed").alias("avg_speed"),
        F.max("speed").alias("max_speed"), F.max("_end").alias("_end"))
    return g.where(~F.col("_end")).select(
        "deviceId", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "readings", "avg_speed", "max_speed")


def feed_rates(recs: DataFrame, watermark: str = TWO_MINUTES) -> DataFrame:
    """Records, value bytes and unreadable values per topic and minute of broker record time."""
    text = utf8_text(F.col("value"))
    r = recs.withColumn("_bad", F.col("value").isNull() | ~is_json_object(text)).withWatermark(
        "timestamp", watermark)
    g = r.groupBy("topic", F.window("timestamp", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("bigint").alias("value_bytes"),
        F.count(F.when(F.col("_bad"), 1)).alias("unreadable"), F.max("_end").alias("_end"))
    return g.where(~F.col("_end")).select("topic", F.col("w.start").alias("window_start"),
                                          "records", "value_bytes", "unreadable")


def _bounded_run(spark: SparkSession, job: str) -> tuple[InputEnd, Lake]:
    configure(spark)
    run = new_run_dir(spark, job)
    return InputEnd(spark, f"{run}/end-of-input"), Lake(run)


def dashboard_minute_metrics_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute readings, devices and average speed from the vehicle stream, once each window closes."""
    end, lake = _bounded_run(spark, "dashboard")
    v = end.follow(vehicle_speeds(spark, FileSource(tables_dir)), "vehicle")
    land_to_end(spark, minute_metrics(v), end, lake, "dashboard_minute_metrics")
    return lake.read(spark, "dashboard_minute_metrics")


def sliding_speed_average_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute windows sliding every minute, per device, from the vehicle stream."""
    end, lake = _bounded_run(spark, "sliding-speed")
    v = end.follow(vehicle_speeds(spark, FileSource(tables_dir)), "vehicle")
    land_to_end(spark, sliding_speeds(v), end, lake, "sliding_speed_average")
    return lake.read(spark, "sliding_speed_average")


def feed_rate_per_minute_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, bytes and unreadable values per topic and minute of record time, all five feeds."""
    end, lake = _bounded_run(spark, "feed-rate")
    src = FileSource(tables_dir)
    recs = None
    for f in FEEDS:
        s = read_record_stream(spark, src, f)
        recs = s if recs is None else recs.unionByName(s)
    land_to_end(spark, feed_rates(end.follow(recs, "records")), end, lake, "feed_rate_per_minute")
    return lake.read(spark, "feed_rate_per_minute")
