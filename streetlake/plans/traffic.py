"""Road traffic reports: journeys between cameras and congested map cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streetlake.operators.latest import first_per_key
from streetlake.plans.common import rows
from streetlake.session import written

MINUTE_US = 60_000_000
HOUR_US = 60 * MINUTE_US


def first_copies(spark: SparkSession, tables_dir: str, name: str, columns: list[str]) -> DataFrame:
    """Decoded ``columns`` and the record ``key`` of one feed: the first copy received of each record.

    Only the columns asked for are shuffled, not the values they were read from.
    """
    d = rows(spark, tables_dir, name, keep=("key", "timestamp", "partition", "offset"))
    return first_per_key(d, ["key"], ["record_time", "partition", "offset"], columns)


def camera_travel_times(spark: SparkSession, tables_dir: str, max_minutes: int = 30) -> DataFrame:
    """Per ordered pair of cameras: journeys, devices, and the least and median minutes between them.

    A journey is a device's sighting by one camera followed by its next sighting,
    by another camera and at most ``max_minutes`` later. Sightings are ordered per
    device and bucket of ``max_minutes``; the first sighting of the following
    bucket is copied to the end of the one before, so no task orders all
    sightings of a busy device.
    """
    s = first_copies(spark, tables_dir, "traffic", ["deviceId", "cameraId", "timestamp"]).where(
        "deviceId is not null and cameraId is not null and timestamp is not null")
    limit = max_minutes * MINUTE_US
    s = s.select("deviceId", F.struct(F.unix_micros("timestamp").alias("t"), "cameraId", "key").alias("seen"))
    s = written(spark, s.withColumn("bucket", F.floor(F.col("seen.t") / limit)), "camera-sightings")
    following = s.groupBy("deviceId", "bucket").agg(F.min("seen").alias("seen")).withColumn("bucket", F.col("bucket") - 1)
    both = s.withColumn("own", F.lit(True)).unionByName(following.withColumn("own", F.lit(False)))
    after = F.lead("seen").over(Window.partitionBy("deviceId", "bucket").orderBy("seen"))
    gap = F.col("after.t") - F.col("seen.t")
    j = both.withColumn("after", after).where(F.col("own") & (F.col("after.cameraId") != F.col("seen.cameraId")) & (gap <= limit))
    return (j.select(F.col("seen.cameraId").alias("from_camera"), F.col("after.cameraId").alias("to_camera"),
                     "deviceId", (gap / MINUTE_US).alias("minutes"))
            .groupBy("from_camera", "to_camera")
            .agg(F.count(F.lit(1)).alias("journeys"), F.countDistinct("deviceId").alias("devices"),
                 F.min("minutes").alias("min_minutes"), F.median("minutes").alias("median_minutes")))


def congestion_episodes(spark: SparkSession, tables_dir: str, free_flow_percent: int = 85, max_share: float = 0.5,
                        min_readings: int = 3) -> DataFrame:
    """Runs of hours in which a 0.01-degree map cell was congested, with its traffic.

    A cell's free-flow speed is the given percentile of all its speeds. An hour is
    congested if it has ``min_readings`` or more and their mean speed is at most
    ``max_share`` of that. Speeds are counted per cell first, so a busy cell weighs
    as much as its number of different speeds.
    """
    v = first_copies(spark, tables_dir, "vehicle", ["deviceId", "timestamp", "latitude", "longitude", "speed"]).where(
        "timestamp is not null and speed between 0 and 200 and latitude is not null and longitude is not null "
        "and not (latitude = 0 and longitude = 0)")
    cell = ["lat_cell", "lon_cell"]
    v = written(spark, v.select(
        F.floor(F.col("latitude") * 100.0).cast("bigint").alias("lat_cell"),
        F.floor(F.col("longitude") * 100.0).cast("bigint").alias("lon_cell"),
        F.floor(F.unix_micros("timestamp") / HOUR_US).alias("hour"), "deviceId", "speed"), "cell-speeds")
    by_speed = Window.partitionBy(*cell).orderBy("speed")
    speeds = v.groupBy(*cell, "speed").agg(F.count(F.lit(1)).alias("n")).select(
        *cell, "speed", F.sum("n").over(by_speed).alias("up_to"), F.sum("n").over(Window.partitionBy(*cell)).alias("all"))
    free = speeds.where(F.col("up_to") * 100 >= F.col("all") * free_flow_percent).groupBy(*cell).agg(
        F.min("speed").alias("free_flow_speed"))
    hours = v.groupBy(*cell, "hour").agg(F.count(F.lit(1)).alias("n"), F.sum("speed").alias("speeds"))
    slow = hours.join(free, cell).where(
        (F.col("n") >= min_readings) & (F.col("speeds") / F.col("n") <= max_share * F.col("free_flow_speed") + 1e-6))
    # Consecutive hours keep the same distance to their rank.
    rank = F.row_number().over(Window.partitionBy(*cell).orderBy("hour"))
    slow = slow.select(*cell, "hour", "free_flow_speed", (F.col("hour") - rank).alias("episode"))
    return v.join(slow, [*cell, "hour"]).groupBy(*cell, "episode").agg(
        F.timestamp_micros(F.min("hour") * HOUR_US).alias("start_time"),
        F.timestamp_micros((F.max("hour") + 1) * HOUR_US).alias("end_time"),
        F.count(F.lit(1)).alias("readings"), F.countDistinct("deviceId").alias("devices"),
        F.avg("speed").alias("avg_speed"), F.first("free_flow_speed").alias("free_flow_speed")).drop("episode")
