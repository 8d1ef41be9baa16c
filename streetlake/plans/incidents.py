"""City incidents: reports of one emergency merged, and traffic around each incident."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetlake.operators.components import components
from streetlake.operators.latest import first_per_key
from streetlake.operators.spatial import close_links, within_period
from streetlake.plans.common import rows
from streetlake.session import written

MINUTE_US = 60_000_000
COPY_ORDER = ["record_time", "partition", "offset"]
PLACED = "latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)"


def city_incidents(reports: DataFrame, radius_km: float = 1.0, interval_us: int = 15 * MINUTE_US) -> DataFrame:
    """``incidentId, city_incident``: which incident ids mean the same emergency.

    Reports (``incidentId, type, timestamp, latitude, longitude``) of one type are linked if they lie within the radius and
    the interval of each other; chains of links join. Reports without a type, time or real position stand alone with their
    id. A city incident is named by its least incident id.
    """
    placed = reports.where("type IS NOT NULL AND timestamp IS NOT NULL").where(PLACED).select(
        F.col("incidentId").alias("id"), F.col("type").alias("kind"), F.col("timestamp").alias("time"),
        F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    merged = components(close_links(placed, radius_km=radius_km, interval_us=interval_us))
    ids = reports.select("incidentId").distinct()
    return ids.join(merged, F.col("incidentId") == F.col("node"), "left").select(
        "incidentId", F.coalesce("component", "incidentId").alias("city_incident"))


def merge_incident_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per emergency, however many incident ids its Active reports were sent under; the ids are written beside."""
    reports = rows(spark, tables_dir, "emergency", keep=(), fields=("deviceId", "incidentId", "type", "timestamp", "location", "status"))
    reports = written(spark, reports.where("status = 'Active' AND incidentId IS NOT NULL"), "incident-reports")
    merged = written(spark, city_incidents(reports), "city-incidents")
    return reports.join(merged, "incidentId").groupBy("city_incident").agg(
        F.min("type").alias("type"), F.countDistinct("incidentId").alias("incidents"), F.countDistinct("deviceId").alias("devices"),
        F.min("timestamp").alias("first_report"), F.max("timestamp").alias("last_report"))


def incident_periods(emergency: DataFrame) -> DataFrame:
    """``incidentId, type, start_time, end_time, latitude, longitude`` of every incident with a known start and place.

    It starts with its first Active report and ends with its last event of any kind.
    """
    active = emergency.where("status = 'Active' AND incidentId IS NOT NULL")
    first = first_per_key(active, ["incidentId"], [F.col("timestamp").isNull(), "timestamp", *COPY_ORDER],
                          ["type", "timestamp", "latitude", "longitude"]).withColumnRenamed("timestamp", "start_time")
    ends = emergency.groupBy("incidentId").agg(F.max("timestamp").alias("end_time"))
    return first.where("start_time IS NOT NULL").where(PLACED).join(ends, "incidentId")


def traffic_impact(incidents: DataFrame, readings: DataFrame, radius_km: float = 1.0, minutes: int = 30) -> DataFrame:
    """Readings and mean speed near each incident in the minutes before it, during it and in the minutes after it."""
    around = F.expr(f"INTERVAL {int(minutes)} MINUTES")
    probes = incidents.select("incidentId", "start_time", "end_time", F.col("latitude").alias("p_lat"), F.col("longitude").alias("p_lon"),
                              (F.col("start_time") - around).alias("p_from"), (F.col("end_time") + around).alias("p_to"))
    points = readings.select("speed", F.col("timestamp").alias("q_time"), F.col("latitude").alias("q_lat"), F.col("longitude").alias("q_lon"))
    near = within_period(probes, points, radius_km=radius_km)
    periods = {"before": "q_time < start_time", "during": "q_time BETWEEN start_time AND end_time", "after": "q_time > end_time"}
    sums = near.groupBy("incidentId").agg(*[
        a for name, holds in periods.items()
        for a in (F.count(F.when(F.expr(holds), 1)).alias(f"readings_{name}"), F.avg(F.when(F.expr(holds), F.col("speed"))).alias(f"speed_{name}"))])
    return incidents.join(sums, "incidentId", "left").select("incidentId", "type", "start_time", "end_time", *[
        c for name in periods for c in (F.coalesce(f"readings_{name}", F.lit(0)).alias(f"readings_{name}"), F.col(f"speed_{name}"))])


def incident_traffic_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fast traffic moved within a kilometre of each incident: half an hour before, during and half an hour after."""
    keep = ("timestamp", "partition", "offset")
    emergency = written(spark, rows(spark, tables_dir, "emergency", keep=keep, fields=("incidentId", "type", "timestamp", "location", "status")),
                        "impact-incidents")
    readings = first_per_key(rows(spark, tables_dir, "vehicle", keep=("key", *keep), fields=("timestamp", "speed", "location")),
                             ["key"], COPY_ORDER, ["timestamp", "speed", "latitude", "longitude"])
    readings = readings.where("timestamp IS NOT NULL AND speed BETWEEN 0 AND 200").where(PLACED)
    return traffic_impact(incident_periods(emergency), written(spark, readings, "impact-readings"))
