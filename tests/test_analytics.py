"""Proximity join, speed anomalies, hotspots and publishing."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

import model
from conftest import tables
from streetlake.operators.spatial import within_distance
from streetlake.plans import analytics as A
from streetlake.plans import publishing


@pytest.mark.parametrize("folder,radius", [("odd", 5.0), ("sf0.01", 8.0)])
def test_vehicles_near_incidents(spark, folder, radius):
    d = tables(folder)
    e, v = model.decoded(d, "emergency"), model.decoded(d, "vehicle")
    reps = [r for r in e if r["status"] == "Active" and r["incidentId"] and r["deviceId"] and r["timestamp"]
            and r["latitude"] is not None and r["longitude"] is not None]
    vs = [x for x in v if x["deviceId"] and x["timestamp"] and x["latitude"] is not None and x["longitude"] is not None]
    want = []
    for r in reps:
        for x in vs:
            if x["deviceId"] != r["deviceId"] and abs(x["timestamp"] - r["timestamp"]) <= dt.timedelta(minutes=5):
                dist = model.haversine(r["latitude"], r["longitude"], x["latitude"], x["longitude"])
                if dist <= radius:
                    want.append(dict(incidentId=r["incidentId"], report_time=r["timestamp"],
                                     vehicle_deviceId=x["deviceId"], vehicle_time=x["timestamp"], distance_km=dist))
    assert want
    model.assert_frame(A.vehicles_near_active_incidents(spark, d, radius_km=radius), want)


def test_proximity_join_is_exact_near_poles_and_the_antimeridian(spark):
    pts = [(89.995, 10.0), (89.995, -170.0), (0.0, 179.999), (0.0, -179.999), (45.0, 0.0), (45.004, 0.004),
           (-89.9999, 0.0), (-89.9999, 120.0), (10.0, 540.0), (10.0, 180.0)]
    t = dt.datetime(2026, 3, 2, 8)
    probes = spark.createDataFrame([(i, a, b, t) for i, (a, b) in enumerate(pts)], "pid int, p_lat double, p_lon double, p_time timestamp")
    points = spark.createDataFrame([(i, a, b, t + dt.timedelta(minutes=1)) for i, (a, b) in enumerate(pts)],
                                   "qid int, q_lat double, q_lon double, q_time timestamp")
    got = {(r.pid, r.qid) for r in within_distance(probes, points, radius_km=1.5, interval_us=300_000_000,
                                                    probe_cols=("p_lat", "p_lon", "p_time"),
                                                    point_cols=("q_lat", "q_lon", "q_time")).collect()}
    want = {(i, j) for i, a in enumerate(pts) for j, b in enumerate(pts)
            if model.haversine(a[0], a[1], b[0], b[1]) <= 1.5}
    assert got == want


def test_speed_anomalies_flag_glitches(spark):
    d = tables("sf0.01")
    out = A.speed_anomaly_detection(spark, d)
    flagged = {(r.partition, r.offset) for r in out.collect()}
    v = model.decoded(d, "vehicle")
    glitches = {(x["partition"], x["offset"]) for x in v if x["deviceId"] is not None and x["speed"] is not None
                and (x["speed"] < 0 or x["speed"] > 250)}
    assert glitches and glitches <= flagged
    assert out.where(F.size("reasons") == 0).count() == 0


def test_usual_speeds_are_not_anomalies(spark):
    # Made-up readings: a steady car and a slow bus, each with one speed unlike its own.
    rows = [(0, i, "car-1", dt.datetime(2026, 3, 2, 8, i % 60, i // 60), 48.0 + i % 5) for i in range(300)]
    rows += [(1, i, "bus-1", dt.datetime(2026, 3, 2, 9, i % 60, i // 60), 18.0 + i % 5) for i in range(300)]
    rows += [(0, 900, "car-1", dt.datetime(2026, 3, 2, 10), 170.0), (1, 900, "bus-1", dt.datetime(2026, 3, 2, 10), 95.0)]
    v = spark.createDataFrame(rows, "partition int, offset long, deviceId string, timestamp timestamp, speed double")
    flagged = A.speed_anomalies(v, v.select("deviceId", "timestamp", "speed")).collect()
    assert {(r.partition, r.offset) for r in flagged} == {(0, 900), (1, 900)}


def test_hotspots_cover_every_incident(spark):
    d = tables("sf0.01")
    e = model.decoded(d, "emergency")
    incidents = {r["incidentId"] for r in e if r["status"] == "Active" and r["incidentId"] and r["deviceId"]
                 and r["timestamp"] and r["latitude"] is not None and r["longitude"] is not None
                 and not (r["latitude"] == 0 and r["longitude"] == 0)}
    h = A.incident_hotspot_clusters(spark, d).collect()
    assert sum(r.incidents for r in h) == len(incidents)
    assert all(r.max_distance_km >= r.mean_distance_km >= 0 for r in h)


def test_publish_feed_records(spark):
    d = tables("odd")
    out = publishing.publish_feed_records(spark, d).collect()
    want = 0
    for n in model.FEED_NAMES:
        want += sum(1 for r in model.decoded(d, n) if r["id"] is not None)
    assert len(out) == want
    for r in out[:500]:
        o = json.loads(r.value)
        assert o["id"] == r.key
        assert all(v is not None for v in o.values())
        if "timestamp" in o:
            assert len(o["timestamp"]) == 26


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_incident_nearest_responders(spark, folder):
    d = tables(folder)
    e, v = model.decoded(d, "emergency"), model.decoded(d, "vehicle")
    reps = {(r["incidentId"], r["timestamp"], r["deviceId"], r["latitude"], r["longitude"]) for r in e
            if r["status"] == "Active" and r["incidentId"] and r["deviceId"] and r["timestamp"]
            and r["latitude"] is not None and r["longitude"] is not None}
    vs = [x for x in v if x["deviceId"] and x["timestamp"] and x["latitude"] is not None and x["longitude"] is not None]
    want = []
    for inc, t, dev, lat, lon in reps:
        best = {}
        for x in vs:
            if x["deviceId"] == dev or abs(x["timestamp"] - t) > dt.timedelta(minutes=2):
                continue
            dist = model.haversine(lat, lon, x["latitude"], x["longitude"])
            if dist > 5.0:
                continue
            key = (dist, abs(x["timestamp"] - t), x["timestamp"])
            if x["deviceId"] not in best or key < best[x["deviceId"]][0]:
                best[x["deviceId"]] = (key, x)
        ranked = sorted(best.items(), key=lambda kv: (kv[1][0][0], kv[0]))[:3]
        for i, (vdev, (key, x)) in enumerate(ranked):
            want.append(dict(incidentId=inc, report_time=t, rank=i + 1, vehicle_deviceId=vdev,
                             vehicle_time=x["timestamp"], distance_km=key[0]))
    model.assert_frame(A.incident_nearest_responders(spark, d), want)
    assert want or folder == "odd"
