"""Transport planning: where trips lead, published within privacy limits, and how fast help reaches every place."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetlake.operators.latest import first_per_key
from streetlake.operators.sequences import gap_sessions
from streetlake.plans.common import rows
from streetlake.session import saved, written

MINUTE_US = 60_000_000
COPY_ORDER = ["record_time", "partition", "offset"]
POSITION = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)"
# Cells of a hundredth of a degree, as in the traffic heat map.
CELLS_PER_DEGREE = 100


def _positioned(spark: SparkSession, tables_dir: str, name: str, fields: Sequence[str]) -> DataFrame:
    """The first copy of each record of a feed, with ``partition, offset`` and ``fields``, if it has a real position."""
    r = rows(spark, tables_dir, name, keep=("key", "timestamp", "partition", "offset"), fields=(*fields, "location"))
    return first_per_key(r, ["key"], COPY_ORDER, ["partition", "offset", *fields, "latitude", "longitude"]).where(POSITION)


def trip_ends(readings: DataFrame, gap_us: int = 10 * MINUTE_US) -> DataFrame:
    """``deviceId, first, last, minutes`` of every trip of two readings or more; both ends are structs with the position.

    Readings of one instant are ordered by partition and offset.
    """
    at = readings.withColumn("at", F.struct("timestamp", "partition", "offset", "latitude", "longitude"))
    trips = gap_sessions(at, ["deviceId"], "timestamp", gap_us, {"first": ("min", "at"), "last": ("max", "at")})
    minutes = (F.unix_micros("session_end") - F.unix_micros("session_start")) / F.lit(float(MINUTE_US))
    return trips.where("readings > 1").select("deviceId", "first", "last", minutes.alias("minutes"))


def private_flows(trips: DataFrame, least_devices: int = 5, zones_per_degree: Sequence[int] = (100, 20, 5, 1)) -> DataFrame:
    """Trips counted from zone to zone, each in the finest zones in which its flow has ``least_devices`` devices.

    Trips whose flow has fewer are grouped again among themselves in the next coarser zones. What is left after the
    coarsest is withheld.
    """
    zones, published = ["from_lat", "from_lon", "to_lat", "to_lon"], []
    for n in zones_per_degree:
        ends = [F.floor(F.col(f"{end}.{axis}") * F.lit(float(n))).cast("bigint")
                for end in ("first", "last") for axis in ("latitude", "longitude")]
        trips = written(trips.sparkSession, trips.select("deviceId", "first", "last", "minutes", *[
            c.alias(z) for c, z in zip(ends, zones)]), "trip-flows")
        # Trips of one device in a flow are summed first, so a flow that holds most trips is spread over its devices.
        by_device = trips.groupBy(*zones, "deviceId").agg(F.count(F.lit(1)).alias("trips"), F.sum("minutes").alias("minutes"))
        flows = saved(by_device.groupBy(*zones).agg(
            F.sum("trips").alias("trips"), F.count(F.lit(1)).alias("devices"),
            (F.sum("minutes") / F.sum("trips")).alias("mean_minutes")).where(F.col("devices") >= least_devices))
        published.append(flows.select(F.lit(n).alias("zones_per_degree"), *zones, "trips", "devices", "mean_minutes"))
        trips = trips.join(flows, zones, "left_anti")
    return reduce(DataFrame.unionByName, published)


def publish_trip_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many trips lead from where to where, as precisely as the privacy of drivers allows."""
    readings = _positioned(spark, tables_dir, "vehicle", ("deviceId", "timestamp"))
    return private_flows(trip_ends(readings.where("deviceId IS NOT NULL AND timestamp IS NOT NULL")))


def _cell(axis: str):
    return F.floor(F.col(axis) * F.lit(float(CELLS_PER_DEGREE))).cast("bigint")


def _tile_minutes(tile: pd.DataFrame) -> pd.DataFrame:
    """Least driving times within one tile of cells, given the times known so far in it and along its border."""
    lat, lon = (tile[c].to_numpy() - tile[c].min() + 1 for c in ("lat_cell", "lon_cell"))
    shape = (lat.max() + 2, lon.max() + 2)
    speed, minutes = np.full(shape, np.nan), np.full(shape, np.inf)
    speed[lat, lon], minutes[lat, lon] = tile["speed"], tile["minutes"].fillna(np.inf)
    # Kilometres to a neighbour one cell up or down, and beside it, follow from the latitude alone.
    middle = np.radians((np.arange(shape[0]) + tile["lat_cell"].min() - 0.5) / CELLS_PER_DEGREE)
    step = np.radians(1 / CELLS_PER_DEGREE)
    ways = []
    for up in (-1, 0, 1):
        for right in (-1, 0, 1):
            if up or right:
                h = np.sin(up * step / 2) ** 2 + np.cos(middle) * np.cos(middle + up * step) * np.sin(right * step / 2) ** 2
                km = 2 * 6371.0 * np.arcsin(np.sqrt(h))
                there = np.roll(speed, (-up, -right), (0, 1))
                ways.append((-up, -right, np.nan_to_num(60 * km[:, None] / ((speed + there) / 2), nan=np.inf)))
    while True:
        before = minutes
        for up, right, cost in ways:
            minutes = np.minimum(minutes, np.roll(minutes, (up, right), (0, 1)) + cost)
        if np.array_equal(before, minutes):
            break
    found = minutes[lat, lon]
    out = tile.assign(minutes=pd.Series(found, tile.index).where(np.isfinite(found)))
    return out[out["own"]][["lat_cell", "lon_cell", "speed", "minutes"]]


def driving_minutes(cells: DataFrame, stations: DataFrame, tile: int = 64) -> DataFrame:
    """``lat_cell, lon_cell, speed, minutes``: the least driving time to each cell from any station, null if there is no way.

    ``cells`` (``lat_cell, lon_cell, speed``) are the drivable ones. One drives between the centres of touching cells at
    the mean of their speeds. Cells are dealt in square tiles of bounded size with a border of their neighbours' cells. All
    tiles are settled at once, again and again until no time changes, which takes about as many steps as tiles are crossed.
    """
    at = ["lat_cell", "lon_cell"]
    starts = stations.select(*at, F.lit(0.0).alias("minutes"))
    known = saved(cells.select(*at, "speed").join(starts, at, "left"))
    near = [F.array_distinct(F.array(*[F.floor((F.col(c) + d) / tile) for d in (-1, 0, 1)])) for c in at]
    state = None
    while True:
        mark = tuple(known.agg(F.count("minutes"), F.bit_xor(F.xxhash64(*at, "minutes"))).first())
        if mark == state:
            return known
        state = mark
        dealt = known.withColumn("tile_lat", F.explode(near[0])).withColumn("tile_lon", F.explode(near[1])).withColumn(
            "own", (F.floor(F.col("lat_cell") / tile) == F.col("tile_lat")) & (F.floor(F.col("lon_cell") / tile) == F.col("tile_lon")))
        known = saved(dealt.groupBy("tile_lat", "tile_lon").applyInPandas(
            _tile_minutes, "lat_cell long, lon_cell long, speed double, minutes double"))


def emergency_reach_map(spark: SparkSession, tables_dir: str, stations: int = 3) -> DataFrame:
    """Minutes from the nearest emergency station to each cell of the city at the speeds driven there, beside its incidents.

    The ``stations`` cells with the most readings of moving vehicles stand for the stations.
    """
    at = [_cell("latitude").alias("lat_cell"), _cell("longitude").alias("lon_cell")]
    moving = _positioned(spark, tables_dir, "vehicle", ("speed",)).where("speed > 0 AND speed <= 200")
    cells = saved(moving.groupBy(*at).agg(F.avg("speed").alias("speed"), F.count(F.lit(1)).alias("readings")))
    busiest = cells.orderBy(F.desc("readings"), "lat_cell", "lon_cell").limit(stations)
    incidents = _positioned(spark, tables_dir, "emergency", ("incidentId", "status")).where("status = 'Active'")
    incidents = incidents.where("incidentId IS NOT NULL").groupBy(*at).agg(F.countDistinct("incidentId").alias("incidents"))
    return driving_minutes(cells, busiest).join(incidents, ["lat_cell", "lon_cell"], "full").select(
        "lat_cell", "lon_cell", "minutes", F.coalesce("incidents", F.lit(0)).alias("incidents"))
