"""Merged incidents and traffic around incidents against plain loops over all pairs."""

import datetime as dt
import random

import pytest

import model
from conftest import tables
from streetlake.plans import incidents

MINUTES = dt.timedelta(minutes=1)


def _placed(r):
    return None not in (r["latitude"], r["longitude"]) and (r["latitude"], r["longitude"]) != (0, 0)


def _merged(reports):
    root = {r["incidentId"]: r["incidentId"] for r in reports}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    usable = [r for r in reports if r["type"] is not None and r["timestamp"] and _placed(r)]
    for k, a in enumerate(usable):
        for b in usable[:k]:
            if (a["type"] == b["type"] and abs(a["timestamp"] - b["timestamp"]) <= 15 * MINUTES
                    and model.haversine(a["latitude"], a["longitude"], b["latitude"], b["longitude"]) <= 1.0):
                low, high = sorted((top(a["incidentId"]), top(b["incidentId"])))
                root[high] = low
    return {i: top(i) for i in root}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_merged_reports_match_all_pairs(spark, folder):
    reports = [r for r in model.decoded(tables(folder), "emergency") if r["status"] == "Active" and r["incidentId"] is not None]
    groups = {}
    for i, city in _merged(reports).items():
        groups.setdefault(city, set()).add(i)
    want = []
    for city, ids in groups.items():
        own = [r for r in reports if r["incidentId"] in ids]
        times = [r["timestamp"] for r in own if r["timestamp"]]
        want.append({"city_incident": city, "type": min((r["type"] for r in own if r["type"] is not None), default=None), "incidents": len(ids),
                     "devices": len({r["deviceId"] for r in own if r["deviceId"] is not None}),
                     "first_report": min(times, default=None), "last_report": max(times, default=None)})
    model.assert_frame(incidents.merge_incident_reports(spark, tables(folder)), want)


@pytest.mark.parametrize("lat,lon", [(53.3, -6.3), (-70.0, 179.999), (0.0, 10.0)])
def test_chains_in_a_crowded_area(spark, lat, lon):
    # Made up for the test: most reports in one place, others in chains whose steps are about as long as the limits.
    rnd, start = random.Random(lat), dt.datetime(2026, 3, 2, 8)
    rows = []
    for i in range(400):
        crowd = i < 250
        spread = 0.003 if crowd else 0.06
        east = lon + rnd.uniform(-2, 2) * spread
        rows.append({"incidentId": f"i{rnd.randrange(350)}", "type": rnd.choice(["Fire", "Fire", "Medical"]),
                     "timestamp": start + rnd.uniform(0, 20 if crowd else 90) * MINUTES,
                     "latitude": lat + rnd.uniform(-1, 1) * spread, "longitude": east - 360 if east > 180 else east})
    df = spark.createDataFrame([tuple(r.values()) for r in rows], "incidentId string, type string, timestamp timestamp, latitude double, longitude double")
    got = {r.incidentId: r.city_incident for r in incidents.city_incidents(df).collect()}
    assert got == _merged(rows) and len(set(got.values())) > 5


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_traffic_around_incidents(spark, folder):
    emergency = model.decoded(tables(folder), "emergency")
    first, ends = {}, {}
    for r in emergency:
        if r["incidentId"] is None:
            continue
        if r["timestamp"]:
            ends[r["incidentId"]] = max(r["timestamp"], ends.get(r["incidentId"], r["timestamp"]))
        rank = (r["timestamp"] is None, r["timestamp"] or dt.datetime.min, r["record_time"], r["partition"], r["offset"])
        if r["status"] == "Active" and (r["incidentId"] not in first or rank < first[r["incidentId"]][0]):
            first[r["incidentId"]] = rank, r
    kept = {}
    for r in sorted(model.decoded(tables(folder), "vehicle"), key=lambda r: (r["record_time"], r["partition"], r["offset"])):
        kept.setdefault(r["key"], r)
    readings = [r for r in kept.values() if r["timestamp"] and r["speed"] is not None and 0 <= r["speed"] <= 200 and _placed(r)]
    want = []
    for i, (_, r) in first.items():
        if not r["timestamp"] or not _placed(r):
            continue
        start, end = r["timestamp"], ends[i]
        row = {"incidentId": i, "type": r["type"], "start_time": start, "end_time": end}
        near = [v for v in readings if start - 30 * MINUTES <= v["timestamp"] <= end + 30 * MINUTES
                and model.haversine(r["latitude"], r["longitude"], v["latitude"], v["longitude"]) <= 1.0]
        for name, holds in (("before", lambda t: t < start), ("during", lambda t: start <= t <= end), ("after", lambda t: t > end)):
            speeds = [v["speed"] for v in near if holds(v["timestamp"])]
            row |= {f"readings_{name}": len(speeds), f"speed_{name}": model.mean(speeds)}
        want.append(row)
    model.assert_frame(incidents.incident_traffic_impact(spark, tables(folder)), want)
