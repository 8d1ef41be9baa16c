"""Proximity join: pairs of points within a great-circle radius and a time interval.

Points are keyed by (time bucket, latitude band, longitude cell). Bands are as
tall as the radius, so a partner lies in the same or a neighbouring band. Cells
in a band are at least as wide as the largest longitude difference a partner at
that band's latitude can have, so it lies in the same or a neighbouring cell;
cells wrap at the antimeridian. Buckets are as long as the interval. Cells are
computed on coordinates taken back from the unit vector, so any input (out of
range, past a pole) lands where its distance says. The smaller side (the
probes) is copied to the 27 neighbouring keys; the exact distance and time are
then checked on the original values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetlake.functions.geo import EARTH_RADIUS_KM, haversine_km
from streetlake.operators.components import components
from streetlake.session import saved

_SAFETY = 1.0 + 1e-9


def _canonical(lat: Column, lon: Column) -> tuple[Column, Column]:
    p, l = F.radians(lat), F.radians(lon)
    x, y, z = F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)
    z = F.when(z > 1.0, 1.0).when(z < -1.0, -1.0).otherwise(z)
    return F.degrees(F.asin(z)), F.degrees(F.atan2(y, x))


def _cells_in_band(band: Column, band_deg: float, radius_km: float, radius: float) -> Column:
    edge = F.least(F.lit(90.0), F.greatest(F.abs(band * band_deg), F.abs((band + 1) * band_deg)) + band_deg)
    ratio = F.lit(math.sin(radius_km / (2 * radius))) / F.cos(F.radians(edge))
    dlon = F.degrees(2 * F.asin(F.least(F.lit(1.0), ratio))) * _SAFETY
    return F.greatest(F.lit(1), F.floor(F.lit(360.0) / dlon).cast("int"))


def _cell(lon_c: Column, cells: Column) -> Column:
    width = F.lit(360.0) / cells
    return F.pmod(F.floor((lon_c + 180.0) / width).cast("int"), cells)


def _placed(points: DataFrame, lat: str, lon: str, band_deg: float, radius_km: float, radius: float) -> DataFrame:
    """Adds the ``_band`` and ``_cell`` a point lies in."""
    lat_c, lon_c = _canonical(F.col(lat), F.col(lon))
    return (points.withColumn("_band", F.floor(lat_c / band_deg).cast("bigint"))
            .withColumn("_cell", _cell(lon_c, _cells_in_band(F.col("_band"), band_deg, radius_km, radius))))


def _around(probes: DataFrame, lat: str, lon: str, band_deg: float, radius_km: float, radius: float) -> DataFrame:
    """A copy of each probe for every ``_band`` and ``_cell`` that a partner can lie in."""
    lat_c, lon_c = _canonical(F.col(lat), F.col(lon))
    return (probes.withColumn("_pband", F.floor(lat_c / band_deg).cast("bigint"))
            .withColumn("_plon_c", lon_c)
            .withColumn("_band", F.explode(F.sequence(F.col("_pband") - 1, F.col("_pband") + 1)))
            .withColumn("_cells", _cells_in_band(F.col("_band"), band_deg, radius_km, radius))
            .withColumn("_c0", _cell(F.col("_plon_c"), F.col("_cells")))
            .withColumn("_cell", F.explode(F.array_distinct(F.transform(
                F.array(F.lit(-1), F.lit(0), F.lit(1)), lambda k: F.pmod(F.col("_c0") + k, F.col("_cells"))))))
            .drop("_pband", "_plon_c", "_cells", "_c0"))


def within_distance(probes: DataFrame, points: DataFrame, *, radius_km: float, interval_us: int,
                    probe_cols=("p_lat", "p_lon", "p_time"), point_cols=("q_lat", "q_lon", "q_time"),
                    radius: float = EARTH_RADIUS_KM) -> DataFrame:
    """Pairs with haversine distance <= ``radius_km`` and |time difference| <= ``interval_us``.

    Adds ``distance_km``. Column names on the two sides must be distinct.
    """
    plat, plon, ptime = probe_cols
    qlat, qlon, qtime = point_cols
    band_deg = math.degrees(radius_km / radius) * _SAFETY

    us = F.unix_micros(F.col(ptime))
    q = _placed(points, qlat, qlon, band_deg, radius_km, radius).withColumn(
        "_tb", F.floor(F.unix_micros(F.col(qtime)) / F.lit(int(interval_us))))
    p = _around(probes, plat, plon, band_deg, radius_km, radius).withColumn("_tb", F.explode(F.sequence(
        F.floor((us - F.lit(int(interval_us))) / F.lit(int(interval_us))),
        F.floor((us + F.lit(int(interval_us))) / F.lit(int(interval_us))))))

    j = p.join(q, ["_tb", "_band", "_cell"]).drop("_tb", "_band", "_cell")
    d = haversine_km(F.col(plat), F.col(plon), F.col(qlat), F.col(qlon), radius)
    gap = F.abs(F.unix_micros(F.col(qtime)) - F.unix_micros(F.col(ptime)))
    return j.withColumn("distance_km", d).where((F.col("distance_km") <= radius_km) & (gap <= int(interval_us)))


def within_period(probes: DataFrame, points: DataFrame, *, radius_km: float, slot_us: int = 30 * 60_000_000,
                  probe_cols=("p_lat", "p_lon", "p_from", "p_to"), point_cols=("q_lat", "q_lon", "q_time"),
                  radius: float = EARTH_RADIUS_KM) -> DataFrame:
    """Pairs within ``radius_km`` whose point's time lies in the probe's own period, both ends included.

    Periods may have any length: a probe is copied only to the time slots in which its surroundings have points.
    ``points`` is read twice. Column names on the two sides must be distinct.
    """
    plat, plon, start, end = probe_cols
    qlat, qlon, qtime = point_cols
    band_deg = math.degrees(radius_km / radius) * _SAFETY

    def slot(time: str) -> Column:
        return F.floor(F.unix_micros(F.col(time)) / F.lit(int(slot_us)))

    q = _placed(points, qlat, qlon, band_deg, radius_km, radius).withColumn("_tb", slot(qtime))
    p = _around(probes, plat, plon, band_deg, radius_km, radius)
    asked = p.join(q.select("_band", "_cell", "_tb").distinct(), ["_band", "_cell"]).where(F.col("_tb").between(slot(start), slot(end)))
    j = asked.join(q, ["_tb", "_band", "_cell"]).drop("_tb", "_band", "_cell").where(F.col(qtime).between(F.col(start), F.col(end)))
    d = haversine_km(F.col(plat), F.col(plon), F.col(qlat), F.col(qlon), radius)
    return j.withColumn("distance_km", d).where(F.col("distance_km") <= radius_km)


def close_links(points: DataFrame, *, radius_km: float, interval_us: int) -> DataFrame:
    """Links ``a, b`` that join the same ids as all pairs of ``points`` within ``radius_km`` and ``interval_us`` would.

    ``points`` has ``id, kind, time, lat, lon``; only points of one kind are linked. They are dealt into cells so small
    that all points of a cell are linked, which takes one link a point. Between cells, one point of each is compared
    first. Points of two neighbouring cells meet only if the links so far leave them apart, so a crowded area
    doesn't make pairs of all its points.
    """
    side = math.degrees(0.7 * radius_km / EARTH_RADIUS_KM)
    lat_c, lon_c = _canonical(F.col("lat"), F.col("lon"))
    band = F.floor(lat_c / side)
    nearest_equator = F.least(F.abs(band * side), F.abs((band + 1) * side))
    cells = F.greatest(F.lit(1), F.ceil(360.0 * F.cos(F.radians(nearest_equator)) / side))
    cell = F.struct("kind", F.floor(F.unix_micros("time") / F.lit(int(interval_us))).alias("slot"), band.alias("band"),
                    F.least(F.floor((lon_c + 180.0) * cells / 360.0), cells - 1).alias("place"))
    points = saved(points.select("id", "time", "lat", "lon", cell.alias("cell")).distinct())
    first = points.groupBy("cell").agg(F.min(F.struct("id", "time", "lat", "lon")).alias("first"))
    inner = points.select("id", "cell").distinct().join(first, "cell").select(F.col("id").alias("a"), F.col("first.id").alias("b"))

    p, q = (first.select(F.col("cell").alias(f"{s}_cell"), *[F.col(f"first.{c}").alias(f"{s}_{c}") for c in ("id", "time", "lat", "lon")]) for s in "pq")
    near = within_distance(p, q, radius_km=3 * radius_km, interval_us=3 * interval_us, probe_cols=("p_lat", "p_lon", "p_time"),
                           point_cols=("q_lat", "q_lon", "q_time")).where("p_cell < q_cell AND p_cell.kind = q_cell.kind")
    gap = F.abs(F.unix_micros("q_time") - F.unix_micros("p_time"))
    near = saved(near.select("p_cell", "q_cell", "p_id", "q_id", ((F.col("distance_km") <= radius_km) & (gap <= int(interval_us))).alias("linked")))
    links = saved(inner.union(near.where("linked").select("p_id", "q_id")).where("a != b").distinct())

    group = components(links)
    for s in "pq":
        near = near.join(group.select(F.col("node").alias(f"{s}_id"), F.col("component").alias(f"{s}_group")), f"{s}_id", "left")
    apart = near.where("NOT linked AND coalesce(p_group, p_id) != coalesce(q_group, q_id)").select("p_cell", "q_cell")
    p, q = (points.select(F.col("cell").alias(f"{s}_cell"), *[F.col(c).alias(f"{s}_{c}") for c in ("id", "time", "lat", "lon")]) for s in "pq")
    met = apart.join(p, "p_cell").join(q, "q_cell").where(
        (haversine_km(F.col("p_lat"), F.col("p_lon"), F.col("q_lat"), F.col("q_lon")) <= radius_km) & (gap <= int(interval_us)))
    return links.union(met.select("p_id", "q_id").distinct())
