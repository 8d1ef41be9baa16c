"""The warehouse star against a plain model of its rules, and its keys when it is built again with more input."""

import datetime as dt

import pytest

import model
import recordgen
from conftest import tables
from streetlake.plans import star
from streetlake.streaming.landing import new_lake

LOW = dt.datetime.min


def _kept(folder, feed):
    kept = {}
    for r in sorted(model.decoded(folder, feed), key=lambda r: (r["record_time"], r["partition"], r["offset"])):
        kept.setdefault(r["key"], r)
    return list(kept.values())


def _context(folder, feed, fields):
    """The latest event of a device in the two minutes up to a time, by looking at all of the device's events."""
    own = model.group(model.decoded(folder, feed), lambda r: r["deviceId"])

    def rank(r):
        return r["timestamp"], *[(r[c] is not None, r[c] if r[c] is not None else "") for c in ("id", *fields)]

    def find(device, time):
        near = [r for r in own.get(device, []) if device is not None and time and r["timestamp"] and dt.timedelta(0) <= time - r["timestamp"] <= dt.timedelta(minutes=2)]
        return max(near, key=rank) if near else dict.fromkeys(fields)

    return find


def _expected(folder):
    vehicles = _kept(folder, "vehicle")
    latest = {}
    for r in sorted(vehicles + _kept(folder, "gps"), key=lambda r: (r["timestamp"] or LOW, r["partition"], r["offset"])):
        for a in ("make", "model", "year", "fuelType", "vehicleType"):
            if r["deviceId"] is not None and r.get(a) is not None:
                latest[r["deviceId"], a] = r[a]
    weather, emergency = _context(folder, "weather", ["temperature", "weatherCondition"]), _context(folder, "emergency", ["type", "status"])
    out = []
    for r in vehicles:
        w, e = weather(r["deviceId"], r["timestamp"]), emergency(r["deviceId"], r["timestamp"])
        out.append({c: r[c] for c in ("deviceId", "timestamp", "latitude", "longitude", "speed")}
                   | {"id": r["key"].decode(), "weatherCondition": w["weatherCondition"], "emergency": e["type"], "emergencyStatus": e["status"]}
                   | {a: latest.get((r["deviceId"], a)) for a in ("make", "model", "year", "fuelType", "vehicleType")})
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_star_matches_the_model(spark, folder):
    model.assert_frame(star.build_warehouse_star(spark, tables(folder)), _expected(tables(folder)))


def test_keys_stay_when_input_is_added(spark, tmp_path):
    source, lake = str(tmp_path / "tables"), new_lake(spark, "star-test")
    parts = [recordgen.split_by_record_time(spark, tables("odd"), n, source, 2) for n in ("vehicle", "gps", "weather", "emergency")]
    keys = []
    for k in range(2):
        for p in parts:
            p[k]()
        built = star.build_star(spark, source, lake)
        vehicles, contexts, facts = (built[n].collect() for n in (star.VEHICLES, star.CONTEXTS, star.FACTS))
        keys.append(({r.deviceId: r.vehicle_key for r in vehicles}, {r[1:]: r.context_key for r in contexts}))
        # Every fact finds exactly one row in each dimension.
        assert len({r.vehicle_key for r in vehicles}) == len(vehicles) and len({r.context_key for r in contexts}) == len(contexts)
        assert {r.vehicle_key for r in facts} <= {r.vehicle_key for r in vehicles}
        assert {r.context_key for r in facts} == {r.context_key for r in contexts}
        model.assert_frame(star.business_view(built), _expected(source))
    (vehicles, contexts), (more_vehicles, more_contexts) = keys
    assert vehicles.items() <= more_vehicles.items() and len(more_vehicles) > len(vehicles) > 5
    assert all(more_contexts.get(c, key) == key for c, key in contexts.items())
