"""Trip flows and driving times against plain loops over trips and cells."""

import datetime as dt
import heapq
import math
import random

import pytest

import model
from conftest import tables
from streetlake.plans import mobility


def _kept(folder, feed):
    kept = {}
    for r in sorted(model.decoded(tables(folder), feed), key=lambda r: (r["record_time"], r["partition"], r["offset"])):
        kept.setdefault(r["key"], r)
    return [r for r in kept.values() if None not in (r["latitude"], r["longitude"]) and abs(r["latitude"]) <= 90
            and abs(r["longitude"]) <= 180 and (r["latitude"], r["longitude"]) != (0, 0)]


def _trips(readings):
    out, gap = [], dt.timedelta(minutes=10)
    for device, own in model.group(readings, lambda r: r["deviceId"]).items():
        own.sort(key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
        trip = []
        for r in own + [None]:
            if trip and (r is None or r["timestamp"] - trip[-1]["timestamp"] > gap):
                if len(trip) > 1:
                    out.append((device, trip[0], trip[-1]))
                trip = []
            trip.append(r)
    return out


def _flows(trips, least):
    want = []
    for n in (100, 20, 5, 1):
        flows = model.group(trips, lambda t: tuple(math.floor(r[c] * n) for r in t[1:] for c in ("latitude", "longitude")))
        trips = []
        for zones, own in flows.items():
            devices = len({t[0] for t in own})
            if devices < least:
                trips += own
                continue
            minutes = [(b["timestamp"] - a["timestamp"]).total_seconds() / 60 for _, a, b in own]
            want.append(dict(zip(("from_lat", "from_lon", "to_lat", "to_lon"), zones), zones_per_degree=n,
                             trips=len(own), devices=devices, mean_minutes=model.mean(minutes)))
    return want


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_trip_flows(spark, folder):
    readings = [r for r in _kept(folder, "vehicle") if r["deviceId"] is not None and r["timestamp"]]
    want = _flows(_trips(readings), 5)
    assert want
    model.assert_frame(mobility.publish_trip_flows(spark, tables(folder)), want)


def _minutes(speeds, stations):
    """Dijkstra's search over cells."""
    best, queue = {}, [(0.0, s) for s in stations]
    while queue:
        t, cell = heapq.heappop(queue)
        if cell in best:
            continue
        best[cell] = t
        for up in (-1, 0, 1):
            for right in (-1, 0, 1):
                other = cell[0] + up, cell[1] + right
                if other in speeds and other not in best:
                    km = model.haversine(*[(c + 0.5) / 100 for c in (*cell, *other)])
                    heapq.heappush(queue, (t + 60 * km / ((speeds[cell] + speeds[other]) / 2), other))
    return best


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_reach_map(spark, folder):
    def cell(r):
        return math.floor(r["latitude"] * 100), math.floor(r["longitude"] * 100)

    moving = model.group([r for r in _kept(folder, "vehicle") if r["speed"] is not None and 0 < r["speed"] <= 200], cell)
    stations = sorted(moving, key=lambda c: (-len(moving[c]), c))[:3]
    best = _minutes({c: model.mean([r["speed"] for r in own]) for c, own in moving.items()}, stations)
    incidents = model.group([r for r in _kept(folder, "emergency") if r["status"] == "Active" and r["incidentId"] is not None], cell)
    want = [{"lat_cell": c[0], "lon_cell": c[1], "minutes": best.get(c), "incidents": len({r["incidentId"] for r in incidents.get(c, [])})}
            for c in {*moving, *incidents}]
    model.assert_frame(mobility.emergency_reach_map(spark, tables(folder)), want)


def test_ways_through_many_tiles(spark):
    # Made up for the test: a maze of cells on both sides of the equator, and an island that no way leads to.
    rnd = random.Random(5)
    speeds = {(a, b): rnd.uniform(5, 120) for a in range(-12, 12) for b in range(-9, 9) if rnd.random() < 0.6} | {(40, 40): 30.0, (-12, -9): 20.0}
    cells = spark.createDataFrame([(*c, s) for c, s in speeds.items()], "lat_cell long, lon_cell long, speed double")
    best = _minutes(speeds, [(-12, -9)])
    got = mobility.driving_minutes(cells, spark.createDataFrame([(-12, -9)], "lat_cell long, lon_cell long"), tile=5)
    model.assert_frame(got, [{"lat_cell": c[0], "lon_cell": c[1], "speed": s, "minutes": best.get(c)} for c, s in speeds.items()])
    assert (40, 40) not in best and len(best) > 100
