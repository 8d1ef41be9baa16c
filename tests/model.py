"""A plain-Python model of the feed rules, used to check the Spark jobs by brute force.

It reads record tables with pyarrow and decodes each value with the json module,
following the decoding rules field by field, independently of Spark's parser.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

FIELDS = {
    "vehicle": ("vehicle_records", "vehicle_data", [
        ("id", "s"), ("deviceId", "s"), ("timestamp", "ts"), ("location", "s"), ("speed", "d"),
        ("direction", "s"), ("make", "s"), ("model", "s"), ("year", "i"), ("fuelType", "s")]),
    "gps": ("gps_records", "gsp_data", [
        ("id", "s"), ("deviceId", "s"), ("timestamp", "ts"), ("speed", "d"), ("direction", "s"),
        ("vehicleType", "s")]),
    "traffic": ("traffic_records", "traffic_data", [
        ("id", "s"), ("deviceId", "s"), ("cameraId", "s"), ("location", "s"), ("timestamp", "ts"),
        ("snapshot", "s")]),
    "weather": ("weather_records", "weather_data", [
        ("id", "s"), ("deviceId", "s"), ("location", "s"), ("timestamp", "ts"), ("temperature", "d"),
        ("weatherCondition", "s"), ("precipitation", "d"), ("windSpeed", "d"), ("humidity", "i"),
        ("airQualityIndex", "d")]),
    "emergency": ("emergency_records", "emergency_data", [
        ("id", "s"), ("deviceId", "s"), ("incidentId", "s"), ("type", "s"), ("timestamp", "ts"),
        ("location", "s"), ("status", "s"), ("description", "s")]),
}
FEED_NAMES = list(FIELDS)
LOCATION_FEEDS = [n for n in FEED_NAMES if any(f == "location" for f, _ in FIELDS[n][2])]

TS_RE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$")
NUM_RE = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def parse_ts(v):
    if not isinstance(v, str) or not TS_RE.match(v):
        return None
    try:
        base = dt.datetime.strptime(v[:19], "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    frac = v[20:] if len(v) > 19 else ""
    return base.replace(microsecond=int((frac + "000000")[:6]) if frac else 0)


def _reject(_):
    raise ValueError("non-numeric constant")


def load_json(b):
    """The value as a JSON object, or None when NULL or not exactly one JSON object."""
    if b is None:
        return None
    s = b.decode("utf-8", "replace")
    try:
        o = json.loads(s, parse_constant=_reject)
    except ValueError:
        return None
    return o if isinstance(o, dict) else None


def _is_num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def decode_value(b, feed):
    fields = FIELDS[feed][2]
    out = {n: None for n, _ in fields}
    o = load_json(b)
    if o is None:
        return out
    for n, t in fields:
        if n not in o or o[n] is None:
            continue
        v = o[n]
        if t == "s":
            out[n] = v if isinstance(v, str) else (json.dumps(v) if _is_num(v) else None)
        elif t == "d":
            out[n] = float(v) if _is_num(v) else None
        elif t == "i":
            out[n] = v if isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31 else None
        elif t == "ts":
            out[n] = parse_ts(v)
    return out


def coords(loc):
    if loc is None:
        return None, None
    parts = loc.replace("(", "").replace(")", "").split(",")

    def num(i):
        if i >= len(parts):
            return None
        p = parts[i].strip(" ")
        return float(p) if NUM_RE.match(p) else None

    return num(0), num(1)


def records(tables_dir, feed):
    table = FIELDS[feed][0]
    d = pq.read_table(f"{tables_dir}/{table}.parquet").to_pylist()
    for r in d:
        r["timestamp"] = r["timestamp"].replace(tzinfo=None)
    return d


def decoded(tables_dir, feed, coordinates=True):
    """Decoded rows with record columns: topic, partition, offset, key, record_time, value + fields."""
    out = []
    for r in records(tables_dir, feed):
        row = {"topic": r["topic"], "partition": r["partition"], "offset": r["offset"],
               "key": r["key"], "record_time": r["timestamp"], "value": r["value"]}
        row.update(decode_value(r["value"], feed))
        if coordinates and "location" in row:
            row["latitude"], row["longitude"] = coords(row["location"])
        out.append(row)
    return out


def haversine(lat1, lon1, lat2, lon2, r=6371.0):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp, dl = p2 - p1, math.radians(lon2) - math.radians(lon1)
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * r * math.asin(math.sqrt(min(1.0, h)))


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def bag(rows, cols):
    """A multiset of rows (tuples over ``cols``), floats rounded to 9 significant digits."""
    return Counter(tuple(norm(r[c]) for c in cols) for r in rows)


def spark_bag(df, cols=None):
    cols = cols or df.columns
    return bag([r.asDict() for r in df.select(*cols).collect()], cols)


def group(rows, key):
    g = defaultdict(list)
    for r in rows:
        g[key(r)].append(r)
    return g


def mean(xs):
    xs = [x for x in xs if x is not None]
    return sum(xs) / len(xs) if xs else None


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.6g}"))
        else:
            out.append((2, repr(norm(v))))
    return out


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return norm(a) == norm(b)


def assert_same_rows(got, want, cols):
    """Multisets of rows are equal, floats compared with a relative tolerance of 1e-9."""
    g = sorted((tuple(r[c] for c in cols) for r in got), key=_sort_key)
    w = sorted((tuple(r[c] for c in cols) for r in want), key=_sort_key)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    for a, b in zip(g, w):
        assert all(_close(x, y) for x, y in zip(a, b)), f"{a} != {b}"


def assert_frame(df, want, cols=None):
    cols = cols or df.columns
    assert_same_rows([r.asDict() for r in df.select(*cols).collect()], want, cols)
