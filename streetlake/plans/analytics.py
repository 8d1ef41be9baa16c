"""Incident awareness and fleet analytics: vehicles near incidents, speed anomalies, hotspots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetlake.functions.geo import EARTH_RADIUS_KM, haversine_km
from streetlake.operators.latest import first_per_key
from streetlake.operators.spatial import within_distance
from streetlake.plans.common import rows
from streetlake.session import written

FIVE_MINUTES_US = 5 * 60_000_000

HOTSPOT_DEGREES = 0.05  # about 5 km


def active_reports(emergency_rows: DataFrame) -> DataFrame:
    """Active incident reports with an incident, device, time and position."""
    return emergency_rows.where(
        (F.col("status") == "Active") & F.col("incidentId").isNotNull() & F.col("deviceId").isNotNull()
        & F.col("timestamp").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def vehicles_near_active_incidents(spark: SparkSession, tables_dir: str, radius_km: float = 1.0,
                                   interval_us: int = FIVE_MINUTES_US) -> DataFrame:
    """Readings of other devices within the radius of an Active report and the interval around it."""
    return vehicles_pairs(spark, tables_dir, radius_km, interval_us).select(
        "incidentId", "report_time", "vehicle_deviceId", "vehicle_time", "distance_km")


# Speeds outside these bounds cannot come from a road vehicle's sensor.
MIN_SPEED_KMH = 0.0
MAX_SPEED_KMH = 250.0


def speed_anomalies(vehicle: DataFrame, gps: DataFrame, *, iqr_factor: float = 3.0,
                    fleet_readings: int = 20, gps_gap_kmh: float = 40.0) -> DataFrame:
    """Readings whose speed is impossible, far from the device's usual range, or far from its GPS.

    Each device's median and inter-quartile range are learned from its own
    readings (approximate percentiles, merged before the shuffle) and averaged with
    the fleet's, which weigh as much as ``fleet_readings`` readings: the fewer a
    device has, the more it is judged as the fleet. A robust score
    ``(speed - median) / (IQR / 1.349)`` is reported for every flagged reading.
    """
    v = vehicle.where(F.col("deviceId").isNotNull() & F.col("speed").isNotNull())
    q = F.percentile_approx("speed", [0.25, 0.5, 0.75], 10000)
    device = v.groupBy("deviceId").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "deviceId", "n", F.col("_q")[0].alias("d_q1"), F.col("_q")[1].alias("d_med"), F.col("_q")[2].alias("d_q3"))
    fleet = v.agg(q.alias("_q")).scalar()
    f_q1, f_med, f_q3 = fleet[0], fleet[1], fleet[2]
    g = gps.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull()).groupBy(
        F.col("deviceId").alias("g_dev"), F.col("timestamp").alias("g_ts")).agg(F.avg("speed").alias("gps_speed"))
    j = (v.join(device, "deviceId", "left")
         .join(g, (F.col("deviceId") == F.col("g_dev")) & (F.col("timestamp") == F.col("g_ts")), "left"))
    own = F.col("n") / (F.col("n") + fleet_readings)
    med = own * F.col("d_med") + (1 - own) * f_med
    iqr = own * (F.col("d_q3") - F.col("d_q1")) + (1 - own) * (f_q3 - f_q1)
    scale = F.greatest(iqr / 1.349, F.lit(1.0))
    score = (F.col("speed") - med) / scale
    reasons = F.array_compact(F.array(
        F.when(F.col("speed") < MIN_SPEED_KMH, F.lit("negative_speed")),
        F.when(F.col("speed") > MAX_SPEED_KMH, F.lit("impossible_speed")),
        F.when(F.abs(F.col("speed") - med) > iqr_factor * F.greatest(iqr, F.lit(1.0)), F.lit("device_outlier")),
        F.when(F.abs(F.col("speed") - F.col("gps_speed")) > gps_gap_kmh, F.lit("gps_disagrees")),
    ))
    out = j.select("partition", "offset", "deviceId", "timestamp", "speed", "gps_speed",
                   med.alias("median_speed"), iqr.alias("iqr_speed"), score.alias("score"),
                   own.alias("own_weight"), reasons.alias("reasons"))
    return out.where(F.size("reasons") > 0)


def speed_anomaly_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle readings flagged as sensor glitches or unusual speeds, with the reasons and a score."""
    # The readings feed the device profiles, the fleet quartiles and the flags: decode them once.
    v = written(spark, rows(spark, tables_dir, "vehicle", keep=("partition", "offset"), coordinates=False)
                .select("partition", "offset", "deviceId", "timestamp", "speed"), "speed-anomalies")
    g = rows(spark, tables_dir, "gps", keep=(), coordinates=False)
    return speed_anomalies(v, g)


def incident_points(emergency_rows: DataFrame) -> DataFrame:
    """One point per incident: where it was first reported Active (zero placeholder left out)."""
    r = active_reports(emergency_rows).where(~((F.col("latitude") == 0) & (F.col("longitude") == 0)))
    return first_per_key(r, ["incidentId"], ["timestamp", "record_time", "partition", "offset"],
                         ["type", "deviceId", "timestamp", "latitude", "longitude"])


def hotspots(points: DataFrame, k: int | None = None, seed: int = 7, max_iter: int = 50) -> DataFrame:
    """k-means over incident positions as unit vectors (distances on the sphere, not on degrees).

    ``k`` defaults to the number of 0.05-degree cells with an incident (the only figure
    brought to the driver). Returns
    one row per hotspot: centre, incidents, mean and largest distance to the
    centre, and the most frequent incident type.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    p, l = F.radians("latitude"), F.radians("longitude")
    pts = points.select("incidentId", "type", "latitude", "longitude",
                        (F.cos(p) * F.cos(l)).alias("x"), (F.cos(p) * F.sin(l)).alias("y"), F.sin(p).alias("z"))
    n = pts.count()
    if n == 0:
        return pts.sparkSession.createDataFrame(
            [], "hotspot int, center_latitude double, center_longitude double, incidents bigint, "
                "mean_distance_km double, max_distance_km double, top_type string")
    # One hotspot for each part of the city with incidents: the number follows their spread, not their count.
    cells = pts.select(F.floor(F.col("latitude") / HOTSPOT_DEGREES), F.floor(F.col("longitude") / HOTSPOT_DEGREES))
    k = min(k or cells.distinct().count(), n)
    if k == 1:
        assigned = pts.withColumn("hotspot", F.lit(0))
    else:
        feats = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(pts)
        model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
                       predictionCol="hotspot").fit(feats)
        assigned = model.transform(feats).drop("features")
    centres = assigned.groupBy("hotspot").agg(F.avg("x").alias("cx"), F.avg("y").alias("cy"), F.avg("z").alias("cz"))
    norm = F.sqrt(F.col("cx") ** 2 + F.col("cy") ** 2 + F.col("cz") ** 2)
    centres = centres.select(
        "hotspot", F.degrees(F.asin(F.col("cz") / norm)).alias("center_latitude"),
        F.degrees(F.atan2(F.col("cy"), F.col("cx"))).alias("center_longitude"))
    a = assigned.join(centres, "hotspot").withColumn(
        "_d", haversine_km(F.col("latitude"), F.col("longitude"), F.col("center_latitude"), F.col("center_longitude"),
                           EARTH_RADIUS_KM))
    types = (a.groupBy("hotspot", "type").agg(F.count(F.lit(1)).alias("_n"))
             .groupBy("hotspot").agg(F.max(F.struct("_n", F.col("type"))).alias("_t")))
    return (a.groupBy("hotspot", "center_latitude", "center_longitude")
            .agg(F.count(F.lit(1)).alias("incidents"), F.avg("_d").alias("mean_distance_km"),
                 F.max("_d").alias("max_distance_km"))
            .join(types, "hotspot").select("hotspot", "center_latitude", "center_longitude", "incidents",
                                           "mean_distance_km", "max_distance_km", F.col("_t.type").alias("top_type")))


def incident_hotspot_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spatial hotspots of incidents, by k-means over where each was first reported Active."""
    # k-means reads its input once per iteration: give it written points, not a decode.
    points = incident_points(rows(spark, tables_dir, "emergency", keep=("timestamp", "partition", "offset")))
    return hotspots(written(spark, points, "incident-hotspots"))


def incident_nearest_responders(spark: SparkSession, tables_dir: str, k: int = 3, radius_km: float = 5.0,
                                interval_us: int = 2 * 60_000_000) -> DataFrame:
    """For each Active report, the ``k`` nearest other vehicles around report time, for dispatch.

    Candidates are readings of other devices within ``radius_km`` and within
    ``interval_us`` of the report (the proximity join). Each device counts once,
    by its nearest reading (ties to the reading closest in time, then the
    earlier one); devices are ranked by that distance, ties to the lower
    deviceId. Copies of a report give one report. The ranking window holds one
    report's nearby devices, a number bounded by the fleet around one place.
    """
    from pyspark.sql import Window

    pairs = vehicles_pairs(spark, tables_dir, radius_km, interval_us)
    gap = F.abs(F.unix_micros("vehicle_time") - F.unix_micros("report_time"))
    report = ["incidentId", "report_time", "report_deviceId"]
    nearest = (pairs.withColumn("_gap", gap)
               .groupBy(*report, "vehicle_deviceId")
               .agg(F.min(F.struct("distance_km", "_gap", "vehicle_time")).alias("_n")))
    w = Window.partitionBy(*report).orderBy(F.col("_n.distance_km"), F.col("vehicle_deviceId"))
    ranked = nearest.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("incidentId", "report_time", "rank", "vehicle_deviceId",
                         F.col("_n.vehicle_time").alias("vehicle_time"), F.col("_n.distance_km").alias("distance_km"))


def vehicles_pairs(spark: SparkSession, tables_dir: str, radius_km: float, interval_us: int) -> DataFrame:
    """Active reports paired with other devices' readings within the radius and interval."""
    reports = active_reports(rows(spark, tables_dir, "emergency", keep=())).select(
        "incidentId", F.col("deviceId").alias("report_deviceId"), F.col("timestamp").alias("report_time"),
        F.col("latitude").alias("p_lat"), F.col("longitude").alias("p_lon"))
    vehicles = rows(spark, tables_dir, "vehicle", keep=()).where(
        F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull() & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()).select(
        F.col("deviceId").alias("vehicle_deviceId"), F.col("timestamp").alias("vehicle_time"),
        F.col("latitude").alias("q_lat"), F.col("longitude").alias("q_lon"))
    pairs = within_distance(reports, vehicles, radius_km=radius_km, interval_us=interval_us,
                            probe_cols=("p_lat", "p_lon", "report_time"),
                            point_cols=("q_lat", "q_lon", "vehicle_time"))
    return pairs.where(F.col("vehicle_deviceId") != F.col("report_deviceId"))
