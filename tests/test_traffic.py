"""Traffic reports against brute-force versions over the decoded rows."""

import datetime as dt
import math
import statistics

import pytest

import model
from conftest import tables
from streetlake.plans import traffic


def _first_copies(folder, feed):
    copies = model.group(model.decoded(tables(folder), feed), lambda r: r["key"])
    return [min(g, key=lambda r: (r["record_time"], r["partition"], r["offset"])) for g in copies.values()]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_camera_travel_times(spark, folder):
    seen = [r for r in _first_copies(folder, "traffic") if None not in (r["deviceId"], r["cameraId"], r["timestamp"])]
    trips = {}
    for device, g in model.group(seen, lambda r: r["deviceId"]).items():
        g.sort(key=lambda r: (r["timestamp"], r["cameraId"], r["key"]))
        for a, b in zip(g, g[1:]):
            if a["cameraId"] != b["cameraId"] and b["timestamp"] - a["timestamp"] <= dt.timedelta(minutes=30):
                trips.setdefault((a["cameraId"], b["cameraId"]), []).append(
                    (device, (b["timestamp"] - a["timestamp"]) / dt.timedelta(minutes=1)))
    want = [dict(from_camera=k[0], to_camera=k[1], journeys=len(g), devices=len({d for d, _ in g}),
                 min_minutes=min(m for _, m in g), median_minutes=statistics.median(m for _, m in g))
            for k, g in trips.items()]
    assert want
    model.assert_frame(traffic.camera_travel_times(spark, tables(folder)), want)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_congestion_episodes(spark, folder):
    v = [r for r in _first_copies(folder, "vehicle")
         if None not in (r["timestamp"], r["speed"], r["latitude"], r["longitude"])
         and 0 <= r["speed"] <= 200 and (r["latitude"], r["longitude"]) != (0, 0)]
    want = []
    for cell, g in model.group(v, lambda r: (math.floor(r["latitude"] * 100), math.floor(r["longitude"] * 100))).items():
        free = sorted(r["speed"] for r in g)[-(-85 * len(g) // 100) - 1]
        hours = model.group(g, lambda r: r["timestamp"].replace(minute=0, second=0, microsecond=0))
        slow = {h for h, rs in hours.items() if len(rs) >= 3 and model.mean([r["speed"] for r in rs]) <= free / 2 + 1e-6}
        for start in sorted(h for h in slow if h - dt.timedelta(hours=1) not in slow):
            end, rs = start, []
            while end in slow:
                rs += hours[end]
                end += dt.timedelta(hours=1)
            want.append(dict(lat_cell=cell[0], lon_cell=cell[1], start_time=start, end_time=end, readings=len(rs),
                             devices=len({r["deviceId"] for r in rs} - {None}),
                             avg_speed=model.mean([r["speed"] for r in rs]), free_flow_speed=free))
    assert want or folder == "odd"
    model.assert_frame(traffic.congestion_episodes(spark, tables(folder)), want)
