"""The cleaned layer: one repaired row per event of every feed, and camera snapshots as binary images."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streetlake.functions.text import is_json_object, utf8_text
from streetlake.operators.latest import first_per_key
from streetlake.plans.common import FEEDS, configure, records, rows
from streetlake.session import new_run_dir
from streetlake.sources.decode import decode
from streetlake.sources.feeds import Feed

COPY_ORDER = ["record_time", "partition", "offset"]


def _misspelt(keys: Column, feed: Feed) -> Column:
    """``field, sent`` for each absent field of which the object has a key that differs only in case: the first such key."""
    found = F.transform(F.array(*map(F.lit, feed.field_names)), lambda f: F.struct(
        f.alias("field"), F.array_min(F.filter(keys, lambda k: F.lower(k) == F.lower(f))).alias("sent")))
    return F.filter(found, lambda x: x["sent"].isNotNull() & ~F.array_contains(keys, x["field"]))


def _number(sent: Column, dtype: T.DataType) -> Column:
    """The decimal number a text starts with; only a whole one for an int field."""
    number = F.regexp_extract(sent, r"^[+-]?[0-9]+(\.[0-9]+)?", 0)
    if isinstance(dtype, T.IntegerType):
        number = F.when(~number.rlike(r"\.[0-9]*[1-9]"), F.regexp_extract(number, r"^[+-]?[0-9]+", 0))
    return number.try_cast(dtype)


def clean(recs: DataFrame, feed: Feed) -> DataFrame:
    """One row per key: ``id``, all fields of the feed with recoverable faults repaired, and ``repaired``, the fields concerned.

    The first record of a key that holds a JSON object counts. A key in the wrong case stands for the absent field. Device ids are
    trimmed and lower-cased. A number sent as text is read as far as it is one. Impossible or zero coordinates become NULL.
    """
    json = utf8_text(F.col("value"))
    objects = recs.where(is_json_object(json)).withColumn("json", json)
    objects = objects.withColumn("misspelt", _misspelt(F.json_object_keys("json"), feed))
    respelt = F.aggregate("misspelt", F.col("json"), lambda text, m: F.regexp_replace(
        text, F.concat(F.lit('"'), m["sent"], F.lit(r'"(\s*:)')), F.concat(F.lit('"'), m["field"], F.lit('"$1'))))
    numbers = [(n, t) for n, t in feed.fields if isinstance(t, (T.DoubleType, T.IntegerType))]
    sent = F.from_json(respelt, T.StructType([T.StructField(n, T.StringType()) for n, _ in numbers] or [T.StructField("none", T.StringType())]))
    objects = objects.withColumn("value", respelt.cast("binary")).withColumn("sent", sent)
    row = decode(objects, feed, keep=("key", "timestamp", "partition", "offset", "misspelt", "sent"))

    device = F.nullif(F.lower(F.trim("deviceId")), F.lit(""))
    changes = {"deviceId": (device, ~device.eqNullSafe(F.col("deviceId")))}
    for name, dtype in numbers:
        number = _number(F.col("sent")[name], dtype)
        changes[name] = F.coalesce(F.col(name), number), F.col(name).isNull() & number.isNotNull()
    repaired = [F.when(changed, F.lit(name)) for name, (_, changed) in changes.items()]
    if feed.has_location:
        fits = F.expr("abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)")
        fits = F.coalesce(fits, F.lit(False))
        repaired.append(F.when(~fits & F.coalesce("latitude", "longitude").isNotNull(), F.lit("location")))
        changes |= {c: (F.when(fits, F.col(c)), None) for c in ("latitude", "longitude")}
    names = F.array_distinct(F.concat(F.col("misspelt.field"), F.array_compact(F.array(*repaired))))
    row = row.select("key", *COPY_ORDER, *[changes[c][0].alias(c) if c in changes else F.col(c) for c in feed.stored_columns if c != "id"],
                     names.alias("repaired"))
    first = first_per_key(row, ["key"], COPY_ORDER, [c for c in row.columns if c not in ("key", *COPY_ORDER)])
    return first.select(utf8_text(F.col("key")).alias("id"), *first.columns[1:])


def clean_city_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a cleaned dataset of each feed, and read the fields they share."""
    configure(spark)
    folder, out = new_run_dir(spark, "clean-feeds"), None
    for f in FEEDS:
        clean(records(spark, tables_dir, f.name), f).write.parquet(f"{folder}/{f.dataset}")
        rows = spark.read.parquet(f"{folder}/{f.dataset}")
        shared = [F.col(c) if c in rows.columns else F.lit(None).cast("double").alias(c) for c in ("latitude", "longitude", "speed")]
        rows = rows.select(F.lit(f.topic).alias("topic"), "id", "deviceId", F.col("timestamp").alias("event_time"), *shared)
        out = rows if out is None else out.union(rows)
    return out


def camera_images(snapshots: DataFrame) -> DataFrame:
    """Adds ``format, image, image_bytes, sha256`` to rows with a ``snapshot``; all NULL unless it is exactly one Base64 image."""
    head = r"^data:image/([^;,]+);base64,"
    data = F.regexp_replace("snapshot", head, "")
    valid = F.col("snapshot").rlike(head) & data.rlike(r"^[A-Za-z0-9+/]+={0,2}\z") & (F.length(data) % 4 == 0)
    found = snapshots.withColumn("format", F.when(valid, F.regexp_extract("snapshot", head, 1))).withColumn("image", F.when(valid, F.unbase64(data)))
    return found.withColumn("image_bytes", F.octet_length("image").cast("long")).withColumn(
        "sha256", F.when(F.col("image").isNotNull(), F.sha2("image", 256)))


def extract_camera_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write camera snapshots as binary images, and rejected ones as they came to a table beside; read the images' metadata."""
    read = rows(spark, tables_dir, "traffic", keep=("key", "timestamp", "partition", "offset"), fields=("deviceId", "cameraId", "timestamp", "snapshot"))
    first = first_per_key(read, ["key"], COPY_ORDER, ["cameraId", "deviceId", "timestamp", "snapshot"]).where("snapshot IS NOT NULL")
    found = camera_images(first).withColumn("outcome", F.when(F.col("image").isNull(), "rejected").otherwise("image"))
    found = found.withColumn("snapshot", F.when(F.col("image").isNull(), F.col("snapshot"))).withColumn("id", utf8_text(F.col("key"))).drop("key")
    folder = new_run_dir(spark, "camera-images")
    found.write.partitionBy("outcome").parquet(folder)
    return spark.read.schema(found.drop("outcome").schema).parquet(folder).where("sha256 IS NOT NULL").select(
        "id", "cameraId", "deviceId", "timestamp", "format", "image_bytes", "sha256")
