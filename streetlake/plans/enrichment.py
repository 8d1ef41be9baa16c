"""Vehicle enrichment jobs: exact instant, device and instant, time window, latest context.

The exact-time enrichment is the lake's enriched dataset: each vehicle reading
with the weather and emergency events stamped with the same event time. Without
the device in the match, devices sharing an instant pair with each other; the
``by_device`` variants add the device to the key, which is the setting for fleets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streetlake.operators.joins import (
    ENRICHED_COLUMNS,
    MINUTE_US,
    VEHICLE_COLUMNS,
    enrich_exact,
    join_at,
    join_latest,
    join_within,
)
from streetlake.plans.common import rows
from streetlake.session import written
from streetlake.plans.sqltext import sql_text

LOOKBACK_US = 2 * MINUTE_US

# The exact-time enrichment in SQL over the record tables (see plans/sql).
ENRICH_EXACT_TIME_SQL = sql_text("enrich_exact_time")
CAMERA_SIGHTINGS_SQL = sql_text("camera_sightings")
SPEED_DISAGREEMENT_GPS_SQL = sql_text("speed_disagreement_gps")


def _vwe(spark: SparkSession, tables_dir: str):
    return (rows(spark, tables_dir, "vehicle", keep=()),
            rows(spark, tables_dir, "weather", keep=()),
            rows(spark, tables_dir, "emergency", keep=()))


def enrich_exact_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (vehicle, weather, emergency) triple sharing one event time, devices mixed."""
    v, w, e = _vwe(spark, tables_dir)
    return enrich_exact(v, w, e)


def enrich_exact_time_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triples sharing event time and deviceId: no cross-device fan-out."""
    v, w, e = _vwe(spark, tables_dir)
    return enrich_exact(v, w, e, by_device=True)


def join_exact_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle reading paired with every weather reading of exactly the same event time."""
    v = rows(spark, tables_dir, "vehicle", keep=()).select(
        F.col("id").alias("vehicle_id"), *VEHICLE_COLUMNS)
    w = rows(spark, tables_dir, "weather", keep=()).select(
        F.col("timestamp").alias("w_timestamp"), F.col("id").alias("weather_id"),
        F.col("deviceId").alias("weather_deviceId"), "temperature", "weatherCondition")
    j = join_at(v, w, left_ts="timestamp", right_ts="w_timestamp")
    return j.select("timestamp", "vehicle_id", "deviceId", "latitude", "longitude", "speed",
                    "direction", "weather_id", "weather_deviceId", "temperature", "weatherCondition")


def _weather_context(w: DataFrame, *cols: str) -> DataFrame:
    return w.select(F.col("deviceId").alias("w_deviceId"),
                    F.col("timestamp").alias("weather_timestamp"), *cols)


def _emergency_context(e: DataFrame) -> DataFrame:
    return e.select(F.col("deviceId").alias("e_deviceId"),
                    F.col("timestamp").alias("emergency_timestamp"),
                    F.col("type").alias("emergency"), F.col("status").alias("emergencyStatus"))


def join_time_window(spark: SparkSession, tables_dir: str, lookback_us: int = LOOKBACK_US) -> DataFrame:
    """Vehicle readings paired with same-device weather readings of the lookback up to them."""
    v = rows(spark, tables_dir, "vehicle", keep=()).select(*VEHICLE_COLUMNS)
    w = _weather_context(rows(spark, tables_dir, "weather", keep=()), "temperature", "weatherCondition")
    j = join_within(v, w, lookback_us=lookback_us, keys=[("deviceId", "w_deviceId")],
                    right_ts="weather_timestamp")
    return j.select(*VEHICLE_COLUMNS, "weather_timestamp", "temperature", "weatherCondition")


WINDOW_COLUMNS = VEHICLE_COLUMNS + ["weather_timestamp", "temperature", "weatherCondition",
                                    "emergency_timestamp", "emergency", "emergencyStatus"]


def enrich_window(v: DataFrame, w: DataFrame, e: DataFrame, lookback_us: int = LOOKBACK_US) -> DataFrame:
    """Same-device (vehicle, weather, emergency) triples with both context times in the lookback."""
    width = max(lookback_us // 4, 1)
    j = join_within(v.select(*VEHICLE_COLUMNS),
                    _weather_context(w, "temperature", "weatherCondition"),
                    lookback_us=lookback_us, keys=[("deviceId", "w_deviceId")],
                    right_ts="weather_timestamp", bucket_us=width, keep_bucket=True).drop("w_deviceId")
    j = join_within(j, _emergency_context(e), lookback_us=lookback_us, bucket_us=width,
                    keys=[("deviceId", "e_deviceId")], right_ts="emergency_timestamp")
    return j.select(*WINDOW_COLUMNS)


def enrich_time_window(spark: SparkSession, tables_dir: str, lookback_us: int = LOOKBACK_US) -> DataFrame:
    """Vehicle readings with every same-device weather and emergency event of the lookback."""
    v, w, e = _vwe(spark, tables_dir)
    return enrich_window(v, w, e, lookback_us)


def latest_weather(v: DataFrame, w: DataFrame, lookback_us: int | None) -> DataFrame:
    ctx = w.select("deviceId", F.col("timestamp").alias("weather_timestamp"),
                   F.col("id").alias("_weather_id"), "temperature", "weatherCondition")
    return join_latest(v, ctx, keys=["deviceId"], right_ts="weather_timestamp",
                       order=["_weather_id", "temperature", "weatherCondition"],
                       payload=["temperature", "weatherCondition"], lookback_us=lookback_us)


def latest_emergency(v: DataFrame, e: DataFrame, lookback_us: int | None) -> DataFrame:
    ctx = e.select("deviceId", F.col("timestamp").alias("emergency_timestamp"),
                   F.col("id").alias("_emergency_id"), F.col("type").alias("emergency"),
                   F.col("status").alias("emergencyStatus"))
    return join_latest(v, ctx, keys=["deviceId"], right_ts="emergency_timestamp",
                       order=["_emergency_id", "emergency", "emergencyStatus"],
                       payload=["emergency", "emergencyStatus"], lookback_us=lookback_us)


def join_latest_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vehicle reading with the latest same-device weather reading at or before it, no limit."""
    # Without a lookback the plan reads both sides twice (a window and a carry table);
    # the decoded rows are written once so the JSON is parsed once.
    v = written(spark, rows(spark, tables_dir, "vehicle", keep=()).select(*VEHICLE_COLUMNS), "latest-weather-v")
    w = written(spark, rows(spark, tables_dir, "weather", keep=()).select(
        "deviceId", "timestamp", "id", "temperature", "weatherCondition"), "latest-weather-w")
    return latest_weather(v, w, None).select(
        *VEHICLE_COLUMNS, "weather_timestamp", "temperature", "weatherCondition")


def enrich_latest(v: DataFrame, w: DataFrame, e: DataFrame,
                  lookback_us: int | None = LOOKBACK_US) -> DataFrame:
    j = latest_weather(v.select(*VEHICLE_COLUMNS), w, lookback_us)
    j = latest_emergency(j, e, lookback_us)
    return j.select(*WINDOW_COLUMNS)


def enrich_latest_context(spark: SparkSession, tables_dir: str,
                          lookback_us: int | None = LOOKBACK_US) -> DataFrame:
    """Every vehicle reading with the latest same-device weather and emergency event of the lookback."""
    v, w, e = _vwe(spark, tables_dir)
    return enrich_latest(v, w, e, lookback_us)


def latest_enriched(enriched: DataFrame) -> DataFrame:
    """The single most recent enriched row; ties broken on every column, greatest first, NULL lowest."""
    return enriched.orderBy(F.col("timestamp").desc_nulls_last(),
                            *[F.col(c).desc_nulls_last() for c in ENRICHED_COLUMNS if c != "timestamp"]
                            ).limit(1)


def latest_enriched_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent reading of the enriched dataset across all devices.

    The enriched columns are those of the vehicle, then the weather, then the
    emergency event, so the greatest row of an instant is made of the greatest
    event of each feed: one row per feed and instant is enough.
    """
    v, w, e = _vwe(spark, tables_dir)
    greatest = [_per_instant(v, F.max(F.struct(*[c for c in VEHICLE_COLUMNS if c != "timestamp"])).alias("v")),
                _per_instant(w, F.max(F.struct("temperature", "weatherCondition")).alias("w")),
                _per_instant(e, F.max(F.struct(F.col("type").alias("emergency"),
                                               F.col("status").alias("emergencyStatus"))).alias("e"))]
    j = greatest[0].join(greatest[1], "timestamp").join(greatest[2], "timestamp")
    return j.orderBy(F.col("timestamp").desc()).limit(1).select("timestamp", "v.*", "w.*", "e.*").select(*ENRICHED_COLUMNS)


def _per_instant(d: DataFrame, *aggregates: Column, by: tuple[str, ...] = ()) -> DataFrame:
    """Aggregates per event time, and per the columns ``by``; rows without a time match nothing."""
    return d.where(F.col("timestamp").isNotNull()).groupBy("timestamp", *by).agg(*aggregates)


def speed_by_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched readings, average speed and temperature per weather condition as sent.

    The enriched dataset has a row for every (vehicle, weather, emergency) triple of
    an instant. Each feed is summed per instant first, and the sums are weighted by
    the other feeds' counts, so the triples are never built.
    """
    v, w, e = _vwe(spark, tables_dir)
    n = F.count(F.lit(1))
    v = _per_instant(v, n.alias("v"), F.sum("speed").alias("speeds"), F.count("speed").alias("v_speed"))
    w = _per_instant(w, n.alias("w"), F.sum("temperature").alias("temperatures"),
                     F.count("temperature").alias("w_temperature"), by=("weatherCondition",))
    e = _per_instant(e, n.alias("e"))
    # Both averages weigh an event by the number of triples it is in.
    return (w.join(v, "timestamp").join(e, "timestamp").groupBy("weatherCondition").agg(
        F.sum(F.expr("v * w * e")).alias("readings"),
        F.try_divide(F.sum(F.expr("speeds * w * e")), F.sum(F.expr("v_speed * w * e"))).alias("avg_speed"),
        F.try_divide(F.sum(F.expr("temperatures * v * e")), F.sum(F.expr("w_temperature * v * e"))).alias("avg_temperature")))


def incident_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched readings taken during an Active emergency, per device and incident type.

    Events are counted per instant before the join, and the counts multiplied, so a
    device meets each incident type of an instant once.
    """
    v, w, e = _vwe(spark, tables_dir)
    n = F.count(F.lit(1))
    v = _per_instant(v, n.alias("v"), by=("deviceId",))
    w = _per_instant(w, n.alias("w"))
    e = _per_instant(e.where(F.col("status") == "Active").withColumnRenamed("type", "emergency"), n.alias("e"),
                     by=("emergency",))
    return (v.join(e.join(w, "timestamp"), "timestamp").groupBy("deviceId", "emergency").agg(
        F.sum(F.expr("v * w * e")).alias("readings"), F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time")))


def daily_enriched_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and UTC day of the device-matched enrichment: volume, speed, rain, emergencies."""
    return (enrich_exact_time_by_device(spark, tables_dir)
            .groupBy("deviceId", F.to_date("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.avg("speed").alias("avg_speed"),
                 F.count(F.when(F.col("weatherCondition") == "Rain", 1)).alias("rain_readings"),
                 F.count(F.when(F.col("emergencyStatus") == "Active", 1)).alias("active_emergency_readings"),
                 F.min("temperature").alias("min_temperature"),
                 F.max("temperature").alias("max_temperature")))


def unmatched_vehicle_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle records the exact-time enrichment drops, with which context feed was missing."""
    v = rows(spark, tables_dir, "vehicle", keep=("partition", "offset")).select(
        "partition", "offset", "deviceId", "timestamp")
    w = rows(spark, tables_dir, "weather", keep=()).select(
        F.col("timestamp").alias("_ts"), F.lit(True).alias("_w"), F.lit(False).alias("_e"))
    e = rows(spark, tables_dir, "emergency", keep=()).select(
        F.col("timestamp").alias("_ts"), F.lit(False).alias("_w"), F.lit(True).alias("_e"))
    instants = (w.unionByName(e).where(F.col("_ts").isNotNull())
                .groupBy("_ts").agg(F.max("_w").alias("_w"), F.max("_e").alias("_e")))
    j = v.join(instants, v["timestamp"] == instants["_ts"], "left")
    out = j.select("partition", "offset", "deviceId", "timestamp",
                   F.coalesce(F.col("_w"), F.lit(False)).alias("has_weather"),
                   F.coalesce(F.col("_e"), F.lit(False)).alias("has_emergency"))
    return out.where(~(F.col("has_weather") & F.col("has_emergency")))


def feed_alignment_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: events in each feed, and vehicle readings matched on device and instant.

    One pass per feed: rows are counted per (device, event time) and feed, which
    also tells whether a vehicle instant has weather and emergency events; the
    device totals are sums over those counts.
    """
    names = ["vehicle", "gps", "traffic", "weather", "emergency"]
    u = None
    for n in names:
        d = rows(spark, tables_dir, n, keep=(), coordinates=False).where(F.col("deviceId").isNotNull())
        d = d.select("deviceId", "timestamp", F.lit(n).alias("_feed"))
        u = d if u is None else u.unionByName(d)
    per_instant = u.groupBy("deviceId", "timestamp").agg(
        *[F.count(F.when(F.col("_feed") == n, 1)).alias(n) for n in names])
    aligned = F.when(F.col("timestamp").isNotNull() & (F.col("weather") > 0) & (F.col("emergency") > 0),
                     F.col("vehicle")).otherwise(0)
    return per_instant.groupBy("deviceId").agg(
        *[F.sum(n).cast("bigint").alias(n) for n in names], F.sum(aligned).cast("bigint").alias("aligned"))


def camera_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic snapshots joined to the vehicle reading of the same device and instant."""
    c = rows(spark, tables_dir, "traffic", keep=()).select(
        "cameraId", "deviceId", "timestamp", F.col("latitude").alias("camera_latitude"),
        F.col("longitude").alias("camera_longitude"))
    v = rows(spark, tables_dir, "vehicle", keep=(), coordinates=False).select(
        F.col("deviceId").alias("v_deviceId"), F.col("timestamp").alias("v_timestamp"),
        "speed", "make", "model", "fuelType")
    j = join_at(c, v, left_ts="timestamp", right_ts="v_timestamp", keys=[("deviceId", "v_deviceId")])
    return j.select("cameraId", "deviceId", "timestamp", "camera_latitude", "camera_longitude",
                    "speed", "make", "model", "fuelType")


def speed_disagreement_gps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle-reported against GPS-reported speed for the same device and instant."""
    v = rows(spark, tables_dir, "vehicle", keep=(), coordinates=False).select(
        "deviceId", "timestamp", F.col("speed").alias("vehicle_speed"))
    g = rows(spark, tables_dir, "gps", keep=(), coordinates=False).select(
        F.col("deviceId").alias("g_deviceId"), F.col("timestamp").alias("g_timestamp"),
        F.col("speed").alias("gps_speed"))
    j = join_at(v, g, left_ts="timestamp", right_ts="g_timestamp", keys=[("deviceId", "g_deviceId")])
    return j.select("deviceId", "timestamp", "vehicle_speed", "gps_speed",
                    (F.col("vehicle_speed") - F.col("gps_speed")).alias("speed_diff"))


def weather_at_incidents(spark: SparkSession, tables_dir: str, lookback_us: int = LOOKBACK_US) -> DataFrame:
    """Each Active emergency report with the reporting device's latest weather of the lookback."""
    e = rows(spark, tables_dir, "emergency", keep=()).where(F.col("status") == "Active").select(
        "incidentId", "type", "deviceId", F.col("timestamp").alias("report_time"))
    payload = ["temperature", "weatherCondition", "precipitation", "windSpeed", "airQualityIndex"]
    w = rows(spark, tables_dir, "weather", keep=()).select(
        "deviceId", F.col("timestamp").alias("weather_timestamp"),
        F.col("id").alias("_weather_id"), *payload)
    j = join_latest(e, w, keys=["deviceId"], left_ts="report_time", right_ts="weather_timestamp",
                    order=["_weather_id", *payload], payload=payload, lookback_us=lookback_us)
    return j.select("incidentId", "type", "deviceId", "report_time", "weather_timestamp", *payload)


# Default limit for camera enforcement reports, in km/h.
SPEED_LIMIT_KMH = 50.0


def camera_speed_violations(spark: SparkSession, tables_dir: str, limit_kmh: float = SPEED_LIMIT_KMH) -> DataFrame:
    """Per camera and UTC hour: sightings, sightings over the speed limit, and the top speed seen.

    A sighting is a traffic snapshot joined to the vehicle reading of the same
    device and instant (copies multiply); speeds outside 0 to 250 km/h are
    sensor glitches and never count as violations.
    """
    s = camera_sightings(spark, tables_dir).where(F.col("cameraId").isNotNull())
    plausible = (F.col("speed") >= 0) & (F.col("speed") <= 250)
    return (s.groupBy("cameraId", F.date_trunc("hour", "timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("sightings"),
                 F.count(F.when(plausible & (F.col("speed") > limit_kmh), 1)).alias("violations"),
                 F.max(F.when(plausible, F.col("speed"))).alias("max_speed")))
