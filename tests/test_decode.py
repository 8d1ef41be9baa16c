"""Decoding and location splitting against the plain-Python model, plus hand-made edge cases."""

import pytest
from pyspark.sql import functions as F

import model
from conftest import tables
from streetlake.plans.common import rows
from streetlake.functions.geo import latitude_of, longitude_of, format_location
from streetlake.functions.text import is_json_object, utf8_text
from streetlake.sources.decode import decode
from streetlake.sources.encode import encode
from streetlake.sources.feeds import feed


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", model.FEED_NAMES)
def test_decode_matches_model(spark, folder, name):
    d = tables(folder)
    cols = ["partition", "offset"] + [n for n, _ in model.FIELDS[name][2]]
    if name in model.LOCATION_FEEDS:
        cols += ["latitude", "longitude"]
    got = model.spark_bag(rows(spark, d, name, keep=("partition", "offset"), location=True), cols)
    want = model.bag(model.decoded(d, name), cols)
    assert got == want


def _records(spark, values):
    data = [(f"k{i}".encode(), v if v is None or isinstance(v, bytes) else v.encode(), "vehicle_data",
             0, i, None, 0) for i, v in enumerate(values)]
    df = spark.createDataFrame(data, "key binary, value binary, topic string, partition int, "
                                     "offset bigint, timestamp timestamp, timestampType int")
    return df


def test_bad_values_give_all_null_rows(spark):
    # Made-up broken values: not JSON, an array, truncated, trailing text, invalid bytes.
    values = ["not json", '[{"id":"a"}]', '{"id":"a"', '{"id":"a"} trailing', b'\xff{"id":"a"}', "", None,
              "{'id':'a'}", '{"id":"a","speed":NaN}']
    out = decode(_records(spark, values), feed("vehicle"), keep=("offset",)).orderBy("offset").collect()
    assert len(out) == len(values)
    for r in out:
        assert all(r[c] is None for c in r.asDict() if c != "offset")


def test_field_faults_null_only_that_field(spark):
    values = [
        '{"id":"a","deviceId":"d","timestamp":"2026-03-02T01:02:03.5","speed":2,"year":1.5}',
        '{"id":"b","DeviceId":"d","timestamp":"2026-03-02 01:02:03","speed":"7","year":2021}',
        '{"id":"c","deviceId":5,"timestamp":"2026-02-30T01:02:03","speed":"NaN","year":99999999999,"firmware":"x"}',
        '{"id":"d","timestamp":"2026-03-02T01:02:03.123456","location":"(1, 2, 3)"}',
    ]
    out = {r["id"]: r for r in decode(_records(spark, values), feed("vehicle")).collect()}
    assert out["a"]["deviceId"] == "d" and out["a"]["speed"] == 2.0 and out["a"]["year"] is None
    assert str(out["a"]["timestamp"]) == "2026-03-02 01:02:03.500000"
    assert out["b"]["deviceId"] is None and out["b"]["timestamp"] is None and out["b"]["speed"] is None
    assert out["b"]["year"] == 2021
    assert out["c"]["deviceId"] == "5" and out["c"]["timestamp"] is None
    assert out["c"]["speed"] is None and out["c"]["year"] is None
    assert out["d"]["timestamp"].microsecond == 123456
    assert (out["d"]["latitude"], out["d"]["longitude"]) == (1.0, 2.0)


def test_location_split_examples(spark):
    cases = [("(53.1, -6.2)", 53.1, -6.2), ("53.1,-6.2", 53.1, -6.2), ("((1.5 , 2))", 1.5, 2.0),
             ("(1, 2, 3)", 1.0, 2.0), ("(53.1)", 53.1, None), ("(unknown)", None, None),
             ("", None, None), (None, None, None), ("(0.0, 0.0)", 0.0, 0.0), ("(abc, 2)", None, 2.0),
             ("(999, 5e-05)", 999.0, 0.00005)]
    df = spark.createDataFrame([(c[0],) for c in cases], "loc string")
    got = df.select(latitude_of(F.col("loc")).alias("a"), longitude_of(F.col("loc")).alias("b")).collect()
    assert [(r.a, r.b) for r in got] == [(c[1], c[2]) for c in cases]


def test_format_location_round_trip(spark):
    df = spark.createDataFrame([(53.3498, -6.2603), (0.0, 0.0), (-1.5, 179.999999), (None, 1.0)],
                               "lat double, lon double")
    out = df.select("lat", "lon", format_location(F.col("lat"), F.col("lon")).alias("t")).collect()
    assert out[0].t == "(53.349800, -6.260300)"
    assert out[1].t == "(0.000000, 0.000000)"
    assert out[3].t is None
    back = df.select(format_location(F.col("lat"), F.col("lon")).alias("t")).select(
        latitude_of(F.col("t")).alias("a"), longitude_of(F.col("t")).alias("b")).collect()
    assert [(r.a, r.b) for r in back[:3]] == [(r.lat, r.lon) for r in out[:3]]


@pytest.mark.parametrize("name", model.FEED_NAMES)
def test_encode_then_decode_gives_rows_back(spark, name):
    d = tables("sf0.01")
    f = feed(name)
    stored = rows(spark, d, name, keep=()).select(*f.stored_columns).where(F.col("id").isNotNull())
    enc = encode(stored, f)
    as_records = enc.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                            "topic", F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"),
                            F.lit(None).cast("timestamp").alias("timestamp"), F.lit(0).alias("timestampType"))
    back = decode(as_records, f, keep=()).select(*f.stored_columns)
    if f.has_location:
        one_null = F.col("latitude").isNull() | F.col("longitude").isNull()
        stored = stored.withColumn("latitude", F.when(~one_null, F.col("latitude"))).withColumn(
            "longitude", F.when(~one_null, F.col("longitude")))
    assert model.spark_bag(back) == model.spark_bag(stored)
    assert enc.where(F.col("topic") != f.topic).count() == 0


def test_feed_ingest_gives_stored_rows(spark):
    f = feed("traffic")
    recs = spark.read.parquet(f"{tables('odd')}/traffic_records.parquet")
    out = f.ingest(recs)
    assert out.columns == ["id", "deviceId", "cameraId", "timestamp", "snapshot", "latitude", "longitude"]
    assert out.count() == recs.count()


def test_only_one_whole_object_is_read(spark):
    # Made up for the test: text after an object, two objects, single quotes, a raw control character.
    bad = ['{"deviceId":"a"} {"deviceId":"b"}', '{"deviceId":"a"}}', '{"deviceId":"a"},{"deviceId":"b"}', "{'deviceId':'a'}",
           '{"deviceId":"a\x01"}', '{"deviceId":"a"', "{}{}"]
    good = ['{"deviceId":"a"}', ' {"deviceId":"a","x":[{"y":1}]}\n', '{"deviceId":"a","speed":"x"}']
    rows = [(i, v.encode()) for i, v in enumerate(bad + good)]
    records = spark.createDataFrame(rows, "offset long, value binary")
    got = {r.offset: r.deviceId for r in decode(records, feed("vehicle"), keep=("offset",)).collect()}
    assert got == {i: None if i < len(bad) else "a" for i in range(len(rows))}
    readable = records.select("offset", is_json_object(utf8_text(F.col("value"))).alias("ok")).collect()
    assert {r.offset for r in readable if r.ok} == set(range(len(bad), len(rows)))


def test_coordinates_are_decimal_numbers(spark):
    given = {"(NaN, 1d)": (None, None), "(Infinity, 0x1p3)": (None, None), "(1e1, -.5)": (10.0, -0.5), "(+3., 4f)": (3.0, None)}
    df = spark.createDataFrame([(k,) for k in given], "location string")
    got = {r.location: (r.a, r.b) for r in df.select("location", latitude_of(F.col("location")).alias("a"), longitude_of(F.col("location")).alias("b")).collect()}
    assert got == given


def test_text_fields_take_text_and_numbers_as_written(spark):
    # Made up for the test: values of other types, also nested ones and text that looks like a field.
    given = {'{"deviceId":true}': None, '{"deviceId": [1]}': None, '{"deviceId":{"id":"x"}}': None, '{"deviceId":1.50}': "1.50", '{"deviceId" : -1e3 }': "-1e3",
             '{"deviceId":null}': None, '{"deviceId":"true"}': "true", '{"deviceId":"[1]","id":false}': "[1]", '{"deviceId":01}': None,
             '{"description":"say \\"deviceId\\": 5","deviceId":"a"}': "a", '{"_meta":{"deviceId":7},"deviceId":"b"}': "b"}
    records = spark.createDataFrame([(i, v.encode()) for i, v in enumerate(given)], "offset long, value binary")
    for fields in (None, ("deviceId",)):
        got = decode(records, feed("emergency"), keep=("offset",), fields=fields).orderBy("offset").collect()
        assert [r.deviceId for r in got] == list(given.values())
