"""Data-quality jobs against brute-force versions over the raw records."""

import datetime as dt
import json

import pytest

import model
from conftest import tables
from streetlake.plans import quality as Q
from streetlake.streaming.landing import new_lake

FOLDERS = ["odd", "sf0.01"]
TWO_MIN = dt.timedelta(minutes=2)


def _recs(d):
    out = []
    for n in model.FEED_NAMES:
        for r in model.records(d, n):
            r["feed"] = n
            out.append(r)
    return out


def _text(b):
    return None if b is None else b.decode("utf-8", "replace")


@pytest.mark.parametrize("folder", FOLDERS)
def test_copies(spark, folder):
    recs = _recs(tables(folder))
    groups = model.group(recs, lambda r: (r["topic"], r["key"]))
    first = [min(g, key=lambda r: (r["timestamp"], r["partition"], r["offset"])) for g in groups.values()]
    want = [dict(topic=r["topic"], key=_text(r["key"]), partition=r["partition"], offset=r["offset"],
                 record_time=r["timestamp"], value=_text(r["value"])) for r in first]
    model.assert_frame(Q.dedup_feed_records(spark, tables(folder)), want)

    want = []
    for (topic, key), g in groups.items():
        if len(g) < 2:
            continue
        a = min(g, key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
        b = max(g, key=lambda r: (r["timestamp"], -r["partition"], -r["offset"]))
        want.append(dict(topic=topic, key=_text(key), copies=len(g), first_offset=a["offset"],
                         last_offset=b["offset"], same_value=len({r["value"] for r in g}) == 1,
                         spread_seconds=(max(r["timestamp"] for r in g) - min(r["timestamp"] for r in g))
                         .total_seconds()))
    model.assert_frame(Q.duplicate_publications(spark, tables(folder)), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantine_and_fields(spark, folder):
    recs = _recs(tables(folder))
    want = []
    for r in recs:
        reason = "null_value" if r["value"] is None else (None if model.load_json(r["value"]) is not None else "not_json")
        if reason:
            want.append(dict(topic=r["topic"], partition=r["partition"], offset=r["offset"], key=_text(r["key"]),
                             reason=reason, raw=_text(r["value"]), record_time=r["timestamp"]))
    model.assert_frame(Q.quarantine_malformed_records(spark, tables(folder)), want)
    sent = Q.all_records(spark, tables(folder))
    bad, passed = Q.quarantine(spark, sent, new_lake(spark, "quarantine"))
    assert passed.schema.names == sent.schema.names and passed.count() == len(recs) - len(want)
    rest = sent.exceptAll(passed)
    assert rest.count() == len(want) and passed.exceptAll(sent).isEmpty()
    assert rest.select("topic", "partition", "offset").exceptAll(bad.select("topic", "partition", "offset")).isEmpty()

    none = Q.quarantine(spark, sent.limit(0), new_lake(spark, "quarantine"))
    assert [t.count() for t in none] == [0, 0]

    viol, drift = [], {}
    for r in recs:
        o = model.load_json(r["value"])
        if o is None:
            continue
        fields = model.FIELDS[r["feed"]][2]
        dec = model.decode_value(r["value"], r["feed"])
        for n, t in fields:
            if t == "s" or n not in o or o[n] is None or dec[n] is not None:
                continue
            v = o[n]
            viol.append(dict(topic=r["topic"], partition=r["partition"], offset=r["offset"], field=n,
                             sent=v if isinstance(v, str) else json.dumps(v)))
        declared = {n for n, _ in fields}
        for k in set(o) - declared:
            drift.setdefault((r["topic"], k), []).append(r["timestamp"])
    model.assert_frame(Q.field_type_violations(spark, tables(folder)), viol)
    want = [dict(topic=t, key_name=k, records=len(ts), first_record_time=min(ts), last_record_time=max(ts))
            for (t, k), ts in drift.items()]
    model.assert_frame(Q.schema_drift_keys(spark, tables(folder)), want)


def _late(d):
    out = []
    for n in model.FEED_NAMES:
        rows = sorted(model.decoded(d, n, coordinates=False),
                      key=lambda r: (r["record_time"], r["partition"], r["offset"]))
        seen = None
        for r in rows:
            t = r["timestamp"]
            if t is not None and seen is not None and t <= seen - TWO_MIN:
                out.append(dict(topic=r["topic"], partition=r["partition"], offset=r["offset"],
                                deviceId=r["deviceId"], event_time=t, max_seen=seen,
                                lag_seconds=(seen - t) / dt.timedelta(seconds=1)))
            if t is not None:
                seen = t if seen is None else max(seen, t)
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_lateness_and_scorecard(spark, folder):
    d = tables(folder)
    late = _late(d)
    model.assert_frame(Q.late_record_report(spark, d), late)
    want = []
    for n in model.FEED_NAMES:
        rows = model.decoded(d, n)
        topic = model.FIELDS[n][1]
        keys = {r["key"] for r in rows}
        ts = [r["timestamp"] for r in rows if r["timestamp"] is not None]
        want.append(dict(
            topic=topic, records=len(rows), distinct_keys=len(keys), duplicate_records=len(rows) - len(keys),
            unreadable=sum(1 for r in rows if model.load_json(r["value"]) is None),
            null_event_time=sum(1 for r in rows if r["timestamp"] is None),
            null_device=sum(1 for r in rows if r["deviceId"] is None),
            bad_location=(sum(1 for r in rows if r["latitude"] is None or r["longitude"] is None)
                          if n in model.LOCATION_FEEDS else None),
            late=sum(1 for x in late if x["topic"] == topic),
            devices=len({r["deviceId"] for r in rows if r["deviceId"] is not None}),
            first_event_time=min(ts), last_event_time=max(ts)))
    model.assert_frame(Q.feed_quality_summary(spark, d), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_locations(spark, folder):
    d = tables(folder)
    split, fmt, bad = [], [], []
    for n in model.LOCATION_FEEDS:
        for r in model.decoded(d, n):
            lat, lon = r["latitude"], r["longitude"]
            split.append(dict(topic=r["topic"], partition=r["partition"], offset=r["offset"],
                              location=r["location"], latitude=lat, longitude=lon))
            text = None if lat is None or lon is None else "(%.6f, %.6f)" % (lat, lon)
            fmt.append(dict(topic=r["topic"], partition=r["partition"], offset=r["offset"], latitude=lat,
                            longitude=lon, location_text=text))
            if lat is not None and lon is not None:
                p = ("latitude_range" if not -90 <= lat <= 90 else "longitude_range" if not -180 <= lon <= 180
                     else "zero_point" if lat == 0 and lon == 0 else None)
                if p:
                    bad.append(dict(topic=r["topic"], partition=r["partition"], offset=r["offset"],
                                    deviceId=r["deviceId"], latitude=lat, longitude=lon, problem=p))
    model.assert_frame(Q.split_location(spark, d), split)
    model.assert_frame(Q.format_location(spark, d), fmt)
    model.assert_frame(Q.coordinate_range_violations(spark, d), bad)


@pytest.mark.parametrize("folder", FOLDERS)
def test_arrival_lag_profile(spark, folder):
    import math
    d = tables(folder)
    groups = {}
    for n in model.FEED_NAMES:
        for r in model.decoded(d, n, coordinates=False):
            if r["timestamp"] is not None:
                k = (r["topic"], r["timestamp"].replace(minute=0, second=0, microsecond=0))
                groups.setdefault(k, []).append((r["record_time"] - r["timestamp"]) / dt.timedelta(seconds=1))
    got = {(r.topic, r.hour): r for r in Q.arrival_lag_profile(spark, d).collect()}
    assert set(got) == set(groups)
    for k, lags in groups.items():
        r, s = got[k], sorted(lags)
        assert r.records == len(s) and math.isclose(r.max_lag_seconds, s[-1], abs_tol=1e-6)
        assert r.over_delay == sum(1 for x in s if x >= 120)
        n = len(s)
        for q, val in ((0.5, r.p50_lag_seconds), (0.9, r.p90_lag_seconds), (0.99, r.p99_lag_seconds)):
            target = math.ceil(q * n)
            assert any(math.isclose(s[i - 1], val, abs_tol=1e-6) and abs(i - target) <= max(1, 0.01 * n)
                       for i in range(1, n + 1))
