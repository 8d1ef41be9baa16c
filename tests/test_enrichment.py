"""Enrichment joins against brute-force versions over the decoded rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import model
import recordgen
from conftest import tables
from streetlake.operators.joins import join_within
from streetlake.plans import enrichment as E

TWO_MIN = dt.timedelta(minutes=2)
FOLDERS = ["odd", "sf0.01"]
ENRICHED = ["deviceId", "timestamp", "latitude", "longitude", "speed", "direction",
            "temperature", "weatherCondition", "emergency", "emergencyStatus"]
WINDOW = ["deviceId", "timestamp", "latitude", "longitude", "speed", "direction",
          "weather_timestamp", "temperature", "weatherCondition",
          "emergency_timestamp", "emergency", "emergencyStatus"]


def _feeds(folder):
    d = tables(folder)
    return model.decoded(d, "vehicle"), model.decoded(d, "weather"), model.decoded(d, "emergency")


def _exact(v, w, e, by_device):
    wi = model.group([x for x in w if x["timestamp"]], lambda x: x["timestamp"])
    ei = model.group([x for x in e if x["timestamp"]], lambda x: x["timestamp"])
    out = []
    for a in v:
        t = a["timestamp"]
        if t is None:
            continue
        for b in wi.get(t, []):
            for c in ei.get(t, []):
                if by_device and not (a["deviceId"] is not None and a["deviceId"] == b["deviceId"] == c["deviceId"]):
                    continue
                out.append(dict(deviceId=a["deviceId"], timestamp=t, latitude=a["latitude"],
                                longitude=a["longitude"], speed=a["speed"], direction=a["direction"],
                                temperature=b["temperature"], weatherCondition=b["weatherCondition"],
                                emergency=c["type"], emergencyStatus=c["status"]))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("by_device", [False, True])
def test_enrich_exact_time(spark, folder, by_device):
    fn = E.enrich_exact_time_by_device if by_device else E.enrich_exact_time
    got = model.spark_bag(fn(spark, tables(folder)), ENRICHED)
    assert got == model.bag(_exact(*_feeds(folder), by_device), ENRICHED)


@pytest.mark.parametrize("folder", FOLDERS)
def test_join_exact_time(spark, folder):
    v, w, _ = _feeds(folder)
    wi = model.group([x for x in w if x["timestamp"]], lambda x: x["timestamp"])
    want = [dict(timestamp=a["timestamp"], vehicle_id=a["id"], deviceId=a["deviceId"], latitude=a["latitude"],
                 longitude=a["longitude"], speed=a["speed"], direction=a["direction"], weather_id=b["id"],
                 weather_deviceId=b["deviceId"], temperature=b["temperature"],
                 weatherCondition=b["weatherCondition"])
            for a in v if a["timestamp"] for b in wi.get(a["timestamp"], [])]
    df = E.join_exact_time(spark, tables(folder))
    model.assert_frame(df, want)


def _in_window(a, b):
    return (a["deviceId"] is not None and a["deviceId"] == b["deviceId"] and a["timestamp"] is not None
            and b["timestamp"] is not None and a["timestamp"] - TWO_MIN <= b["timestamp"] <= a["timestamp"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_enrich_time_window(spark, folder):
    v, w, e = _feeds(folder)
    wd = model.group(w, lambda x: x["deviceId"])
    ed = model.group(e, lambda x: x["deviceId"])
    pairs, triples = [], []
    for a in v:
        for b in wd.get(a["deviceId"], []):
            if not _in_window(a, b):
                continue
            base = dict(deviceId=a["deviceId"], timestamp=a["timestamp"], latitude=a["latitude"],
                        longitude=a["longitude"], speed=a["speed"], direction=a["direction"],
                        weather_timestamp=b["timestamp"], temperature=b["temperature"],
                        weatherCondition=b["weatherCondition"])
            pairs.append(base)
            for c in ed.get(a["deviceId"], []):
                if _in_window(a, c):
                    triples.append(dict(base, emergency_timestamp=c["timestamp"], emergency=c["type"],
                                        emergencyStatus=c["status"]))
    assert model.spark_bag(E.join_time_window(spark, tables(folder))) == model.bag(pairs, WINDOW[:9])
    assert model.spark_bag(E.enrich_time_window(spark, tables(folder)), WINDOW) == model.bag(triples, WINDOW)


def test_window_join_compares_microseconds(spark):
    left = spark.createDataFrame([("car", 200_000_000)], "k string, us long").selectExpr("k", "timestamp_micros(us) AS timestamp")
    times = [79_999_999, 80_000_000, 200_000_000, 200_000_001]
    right = spark.createDataFrame([("car", t) for t in times], "rk string, us long").selectExpr(
        "rk", "us", "timestamp_micros(us) AS r_timestamp")
    pairs = join_within(left, right, lookback_us=120_000_000, keys=[("k", "rk")])
    assert sorted(r.us for r in pairs.collect()) == [80_000_000, 200_000_000]
    # Adding an interval to each pair's time costs more than comparing numbers.
    assert "INTERVAL" not in pairs._jdf.queryExecution().optimizedPlan().toString()


def _key(x):
    return tuple((0,) if v is None else (1, v) for v in x)


def _latest(a, ctx, order, lookback):
    t, dev = a["timestamp"], a["deviceId"]
    if t is None or dev is None:
        return None
    cands = [c for c in ctx.get(dev, []) if c["timestamp"] is not None and c["timestamp"] <= t
             and (lookback is None or c["timestamp"] >= t - lookback)]
    if not cands:
        return None
    return max(cands, key=lambda c: _key([c["timestamp"]] + [c[o] for o in order]))


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("lookback", [None, TWO_MIN])
def test_latest_context(spark, folder, lookback):
    v, w, e = _feeds(folder)
    wd = model.group(w, lambda x: x["deviceId"])
    ed = model.group(e, lambda x: x["deviceId"])
    want = []
    for a in v:
        b = _latest(a, wd, ["id", "temperature", "weatherCondition"], lookback)
        c = _latest(a, ed, ["id", "type", "status"], lookback)
        want.append(dict(deviceId=a["deviceId"], timestamp=a["timestamp"], latitude=a["latitude"],
                         longitude=a["longitude"], speed=a["speed"], direction=a["direction"],
                         weather_timestamp=b and b["timestamp"], temperature=b and b["temperature"],
                         weatherCondition=b and b["weatherCondition"],
                         emergency_timestamp=c and c["timestamp"], emergency=c and c["type"],
                         emergencyStatus=c and c["status"]))
    if lookback is None:
        got = model.spark_bag(E.join_latest_weather(spark, tables(folder)))
        assert got == model.bag(want, WINDOW[:9])
    else:
        got = model.spark_bag(E.enrich_latest_context(spark, tables(folder)), WINDOW)
        assert got == model.bag(want, WINDOW)


@pytest.mark.parametrize("folder", FOLDERS)
def test_weather_at_incidents(spark, folder):
    _, w, e = _feeds(folder)
    wd = model.group(w, lambda x: x["deviceId"])
    payload = ["temperature", "weatherCondition", "precipitation", "windSpeed", "airQualityIndex"]
    want = []
    for a in e:
        if a["status"] != "Active":
            continue
        b = _latest(a, wd, ["id"] + payload, TWO_MIN)
        want.append(dict(incidentId=a["incidentId"], type=a["type"], deviceId=a["deviceId"],
                         report_time=a["timestamp"], weather_timestamp=b and b["timestamp"],
                         **{p: b and b[p] for p in payload}))
    df = E.weather_at_incidents(spark, tables(folder))
    model.assert_frame(df, want)


def test_latest_enriched_row(spark):
    rows = _exact(*_feeds("odd"), False)
    best = max(rows, key=lambda r: _key([r[c] for c in ENRICHED[1:2] + ENRICHED[:1] + ENRICHED[2:]]))
    got = E.latest_enriched_row(spark, tables("odd")).collect()
    assert len(got) == 1 and model.bag([got[0].asDict()], ENRICHED) == model.bag([best], ENRICHED)


@pytest.mark.parametrize("folder", FOLDERS)
def test_unmatched_and_alignment(spark, folder):
    v, w, e = _feeds(folder)
    wt = {x["timestamp"] for x in w if x["timestamp"]}
    et = {x["timestamp"] for x in e if x["timestamp"]}
    want = []
    for a in v:
        hw, he = a["timestamp"] in wt, a["timestamp"] in et
        if not (hw and he):
            want.append(dict(partition=a["partition"], offset=a["offset"], deviceId=a["deviceId"],
                             timestamp=a["timestamp"], has_weather=hw, has_emergency=he))
    df = E.unmatched_vehicle_readings(spark, tables(folder))
    model.assert_frame(df, want)

    d = tables(folder)
    per = {n: model.decoded(d, n, coordinates=False) for n in model.FEED_NAMES}
    wk = {(x["deviceId"], x["timestamp"]) for x in w}
    ek = {(x["deviceId"], x["timestamp"]) for x in e}
    devices = {x["deviceId"] for n in per for x in per[n] if x["deviceId"] is not None}
    want = []
    for dev in devices:
        row = {n: sum(1 for x in per[n] if x["deviceId"] == dev) for n in model.FEED_NAMES}
        row["aligned"] = sum(1 for x in v if x["deviceId"] == dev and x["timestamp"] is not None
                             and (dev, x["timestamp"]) in wk and (dev, x["timestamp"]) in ek)
        want.append(dict(deviceId=dev, **row))
    df = E.feed_alignment_by_device(spark, d)
    model.assert_frame(df, want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_reports_on_the_enriched_dataset(spark, folder):
    feeds = _feeds(folder)
    rows = _exact(*feeds, False)
    want = [dict(weatherCondition=k, readings=len(g), avg_speed=model.mean([r["speed"] for r in g]),
                 avg_temperature=model.mean([r["temperature"] for r in g]))
            for k, g in model.group(rows, lambda r: r["weatherCondition"]).items()]
    model.assert_frame(E.speed_by_weather(spark, tables(folder)), want)

    active = [r for r in rows if r["emergencyStatus"] == "Active"]
    want = [dict(deviceId=k[0], emergency=k[1], readings=len(g), first_time=min(r["timestamp"] for r in g),
                 last_time=max(r["timestamp"] for r in g))
            for k, g in model.group(active, lambda r: (r["deviceId"], r["emergency"])).items()]
    model.assert_frame(E.incident_exposure(spark, tables(folder)), want)

    def low_high(g):
        t = [r["temperature"] for r in g if r["temperature"] is not None]
        return dict(min_temperature=min(t, default=None), max_temperature=max(t, default=None))

    want = [dict(deviceId=k[0], day=k[1], readings=len(g), avg_speed=model.mean([r["speed"] for r in g]),
                 rain_readings=sum(r["weatherCondition"] == "Rain" for r in g),
                 active_emergency_readings=sum(r["emergencyStatus"] == "Active" for r in g), **low_high(g))
            for k, g in model.group(_exact(*feeds, True), lambda r: (r["deviceId"], r["timestamp"].date())).items()]
    model.assert_frame(E.daily_enriched_rollup(spark, tables(folder)), want)


def test_reports_where_many_devices_share_instants(spark, tmp_path):
    # Made-up events: 12 devices stamp the same 3 instants, with repeats and missing values.
    def events(feed, n, **fields):
        return [dict(id=f"{feed}{i}", deviceId=f"car-{i % 12}", timestamp=f"2026-03-02T08:0{i % 3}:00",
                     **{k: v[i % len(v)] for k, v in fields.items()}) for i in range(n)]

    made = {"vehicle": events("v", 60, speed=[10.0, None, 30.0, 55.5, 7.0]),
            "weather": events("w", 35, temperature=[4.0, 5.0, None, 9.0], weatherCondition=["Rain", None, "Fog", "Rain", "Sunny"]),
            "emergency": events("e", 25, type=["Fire", "None"], status=["Active", "Resolved", "Active"])}
    for feed, rows in made.items():
        recordgen.write_table(recordgen.event_records(spark, feed, rows), str(tmp_path), feed)
    triples = E.enrich_exact_time(spark, str(tmp_path)).cache()
    want = triples.groupBy("weatherCondition").agg(
        F.count("*").alias("readings"), F.avg("speed").alias("avg_speed"), F.avg("temperature").alias("avg_temperature"))
    model.assert_frame(E.speed_by_weather(spark, str(tmp_path)), [r.asDict() for r in want.collect()])
    want = triples.where("emergencyStatus = 'Active'").groupBy("deviceId", "emergency").agg(
        F.count("*").alias("readings"), F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))
    model.assert_frame(E.incident_exposure(spark, str(tmp_path)), [r.asDict() for r in want.collect()])
    best = triples.orderBy(F.desc("timestamp"), *[F.desc_nulls_last(c) for c in ENRICHED if c != "timestamp"]).first()
    assert E.latest_enriched_row(spark, str(tmp_path)).collect() == [best]
