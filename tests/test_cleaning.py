"""Repairs and images against plain Python readings of the same records."""

import base64
import hashlib
import re

import pytest

import model
from conftest import tables
from streetlake.plans import cleaning
from streetlake.sources.feeds import feed


def _first_objects(folder, name):
    found = {}
    for r in sorted(model.records(tables(folder), name), key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
        o = None if r["value"] is None else model.load_json(r["value"])
        if o is not None:
            found.setdefault(r["key"], (r, o))
    return found


def _cleaned(o, name):
    out = dict.fromkeys(("deviceId", "event_time", "latitude", "longitude", "speed"))
    for field, kind in model.FIELDS[name][2]:
        if field not in o:
            near = sorted(k for k in o if k.lower() == field.lower())
            value = o[near[0]] if near else None
        else:
            value = o[field]
        if field == "speed":
            if isinstance(value, str):
                start = re.match(r"[+-]?[0-9]+(\.[0-9]+)?", value)
                value = float(start.group()) if start else None
            out["speed"] = float(value) if isinstance(value, (int, float)) and not isinstance(value, bool) else None
        elif field == "deviceId":
            out["deviceId"] = value.strip(" ").lower() or None if isinstance(value, str) else None
        elif field == "timestamp":
            out["event_time"] = model.parse_ts(value)
        elif field == "location":
            lat, lon = model.coords(value if isinstance(value, str) else None)
            if None not in (lat, lon) and abs(lat) <= 90 and abs(lon) <= 180 and (lat, lon) != (0, 0):
                out["latitude"], out["longitude"] = lat, lon
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_cleaned_feeds_match_the_rules(spark, folder):
    want = [{"topic": r["topic"], "id": key.decode("utf-8", "replace"), **_cleaned(o, name)}
            for name in model.FEED_NAMES for key, (r, o) in _first_objects(folder, name).items()]
    model.assert_frame(cleaning.clean_city_feeds(spark, tables(folder)), want)


def test_repairs_are_recorded(spark):
    # Made up for the test.
    given = {'{"DeviceId":" Car-1 ","deviceid":"x","speed":"35.2 units","year":"2021","location":"(0,0)"}': ("car-1", 35.2, 2021, ["deviceId", "location", "speed", "year"]),
             '{"deviceId":null,"DEVICEID":"b","speed":3,"year":"2021.5"}': (None, 3.0, None, []),
             '{"deviceId":"a","speed":"fast","year":"2020.0x","location":"(1, 2)"}': ("a", None, 2020, ["year"]),
             '{"deviceId":"  "}': (None, None, None, ["deviceId"])}
    records = spark.createDataFrame([(str(i).encode(), v.encode(), 0, i, None) for i, v in enumerate(given)],
                                    "key binary, value binary, partition int, offset long, timestamp timestamp")
    got = cleaning.clean(records, feed("vehicle")).orderBy("id").collect()
    assert [(r.deviceId, r.speed, r.year, sorted(r.repaired)) for r in got] == list(given.values())


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_images_match_a_strict_decoder(spark, folder):
    want, seen = [], set()
    for r in sorted(model.decoded(tables(folder), "traffic"), key=lambda r: (r["record_time"], r["partition"], r["offset"])):
        if r["key"] in seen:
            continue
        seen.add(r["key"])
        found = re.fullmatch(r"data:image/([^;,]+);base64,([A-Za-z0-9+/]+={0,2})", r["snapshot"] or "")
        if found and len(found[2]) % 4 == 0:
            data = base64.b64decode(found[2], validate=True)
            want.append({"id": r["key"].decode("utf-8", "replace"), "cameraId": r["cameraId"], "deviceId": r["deviceId"], "timestamp": r["timestamp"],
                         "format": found[1], "image_bytes": len(data), "sha256": hashlib.sha256(data).hexdigest()})
    assert want
    model.assert_frame(cleaning.extract_camera_images(spark, tables(folder)), want)


def test_odd_snapshots_are_rejected(spark):
    # Made up for the test.
    head = "data:image/png;base64,"
    given = {head + "AAAA": 3, head + "AAA=": 2, head + "AA==": 1, head: None, head + "A===": None, head + "AAA": None, head + "AAAA\n": None, head + "AA-_": None,
             "x" + head + "AAAA": None, "data:image/;base64,AAAA": None, "data:image/a;b;base64,AAAA": None, "data:image/jpeg;base64,...": None, head + "AA==AAAA": None}
    rows = cleaning.camera_images(spark.createDataFrame([(s,) for s in given], "snapshot string")).collect()
    assert {r.snapshot: r.image_bytes for r in rows} == given
