"""Data-quality jobs over the raw broker records of all five feeds.

They explain what the landing keeps as it is: re-sent copies, values that are
not JSON objects, fields lost to type mismatches, undeclared keys, impossible
coordinates and late arrivals. Everything is per record or an aggregate keyed by
(topic, key) or (topic, field), so no group is larger than a key's copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streetlake.functions.geo import format_location as location_text
from streetlake.functions.text import is_json_object, numbers_as_text, strict_timestamp, utf8_text
from streetlake.functions.timecols import seconds_between
from streetlake.operators.latest import first_per_key
from streetlake.operators.sequences import prior_max
from streetlake.plans.common import FEEDS, LOCATION_FEEDS, configure, records, rows
from streetlake.session import written
from streetlake.plans.sqltext import sql_text
from streetlake.sources.decode import decode, event_struct
from streetlake.sources.feeds import Feed
from streetlake.streaming.catalog import register_dataset
from streetlake.streaming.lake import Lake
from streetlake.streaming.landing import new_lake

TWO_MINUTES_US = 2 * 60_000_000

# Undeclared top-level keys in SQL over the record tables (see plans/sql).
SCHEMA_DRIFT_KEYS_SQL = sql_text("schema_drift_keys")
LATE_RECORD_REPORT_SQL = sql_text("late_record_report")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def all_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records of every feed in one frame."""
    return _union([records(spark, tables_dir, f.name) for f in FEEDS])


def dedup_records(recs: DataFrame) -> DataFrame:
    """One record per (topic, key): the first copy the broker received."""
    first = first_per_key(recs, ["topic", "key"], ["timestamp", "partition", "offset"],
                          ["partition", "offset", "timestamp", "value"])
    return first.select("topic", utf8_text(F.col("key")).alias("key"), "partition", "offset",
                        F.col("timestamp").alias("record_time"),
                        utf8_text(F.col("value")).alias("value"))


def dedup_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly-once view of each feed: the first received copy per topic and key."""
    return dedup_records(all_records(spark, tables_dir))


def duplicate_publications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys published more than once per topic: copies, first and last offset, equality, spread."""
    # Digests stand for the values, which may be long, in the shuffle.
    r = all_records(spark, tables_dir).withColumn("value", F.sha2("value", 256))
    first = F.min(F.struct("timestamp", "partition", "offset"))
    # Latest copy by record time; ties to the lower partition and offset.
    last = F.max(F.struct(F.col("timestamp"), (-F.col("partition")).alias("np"),
                          (-F.col("offset")).alias("no"), F.col("offset")))
    same = (F.count("value") == 0) | ((F.count("value") == F.count(F.lit(1))) &
                                      (F.min("value") == F.max("value")))
    g = r.groupBy("topic", "key").agg(
        F.count(F.lit(1)).alias("copies"), first.alias("_f"), last.alias("_l"),
        same.alias("same_value"), F.min("timestamp").alias("_lo"), F.max("timestamp").alias("_hi"))
    return g.where(F.col("copies") >= 2).select(
        "topic", utf8_text(F.col("key")).alias("key"), "copies",
        F.col("_f.offset").alias("first_offset"), F.col("_l.offset").alias("last_offset"),
        "same_value", seconds_between(F.col("_hi"), F.col("_lo")).alias("spread_seconds"))


def classify_records(recs: DataFrame) -> DataFrame:
    """Adds ``reason``: 'null_value', 'not_json', or NULL for a value that is one JSON object."""
    text = utf8_text(F.col("value"))
    return recs.withColumn("reason", F.when(F.col("value").isNull(), "null_value")
                           .when(~is_json_object(text), "not_json"))


def quarantine(spark: SparkSession, recs: DataFrame, lake: Lake) -> tuple[DataFrame, DataFrame]:
    """Part records into the tables ``quarantined_records`` and ``passed_records`` of the lake's database.

    Passed records are stored unchanged. Quarantined ones are stored as text with their ``reason``. Every record is
    read and judged once: all are written by their verdict first, and only the bad ones are read again. Returns both tables.
    """
    judged, bad = lake.data("judged_records"), lake.data("quarantined_records")
    verdict = F.when(F.col("reason").isNull(), "passed").otherwise("quarantined")
    classify_records(recs).withColumn("verdict", verdict).write.partitionBy("verdict").parquet(judged)
    columns = [*recs.schema.fields, T.StructField("reason", T.StringType()), T.StructField("verdict", T.StringType())]
    spark.read.schema(T.StructType(columns)).parquet(judged).where("verdict = 'quarantined'").select(
        "topic", "partition", "offset", utf8_text(F.col("key")).alias("key"), "reason",
        utf8_text(F.col("value")).alias("raw"), F.col("timestamp").alias("record_time")).write.parquet(bad)
    quarantined = register_dataset(spark, lake, "quarantined_records")
    passed = lake.table("passed_records")
    spark.catalog.createTable(passed, path=f"{judged}/verdict=passed", source="parquet", schema=recs.schema)
    return spark.table(quarantined), spark.table(passed)


def quarantine_malformed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose value cannot be decoded at all, from the quarantine table; all others pass on unchanged."""
    bad, _ = quarantine(spark, all_records(spark, tables_dir), new_lake(spark, "quarantine"))
    return bad


def _raw_schema(feed: Feed) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in feed.field_names])


def type_violations(recs: DataFrame, feed: Feed) -> DataFrame:
    """Fields sent with a non-null JSON value that decoding lost to a type or format mismatch."""
    text = utf8_text(F.col("value"))
    objects = recs.where(F.col("value").isNotNull() & is_json_object(text))
    staged = objects.select(
        "topic", "partition", "offset",
        F.from_json(numbers_as_text(text, feed.field_names), _raw_schema(feed), {"mode": "PERMISSIVE"}).alias("_raw"),
        event_struct(F.col("value"), feed).alias("_typed"))
    checks = []
    for name, dtype in feed.fields:
        if isinstance(dtype, T.StringType):
            continue  # text has no format to violate
        raw = F.col(f"_raw.{name}")
        typed = F.col(f"_typed.{name}")
        if isinstance(dtype, T.TimestampType):
            typed = strict_timestamp(typed)
        checks.append(F.when(raw.isNotNull() & typed.isNull(),
                             F.struct(F.lit(name).alias("field"), raw.alias("sent"))))
    found = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return staged.select("topic", "partition", "offset", F.explode(found).alias("_v")).select(
        "topic", "partition", "offset", "_v.field", "_v.sent")


def field_type_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every declared field that was sent but did not fit the feed's schema."""
    return _union([type_violations(records(spark, tables_dir, f.name), f) for f in FEEDS])


def drift_keys(recs: DataFrame, feed: Feed) -> DataFrame:
    text = utf8_text(F.col("value"))
    declared = F.array(*[F.lit(n) for n in feed.field_names])
    keys = F.array_distinct(F.json_object_keys(text))
    k = (recs.where(F.col("value").isNotNull() & is_json_object(text))
         .select("topic", F.col("timestamp").alias("record_time"), F.explode(keys).alias("key_name"))
         .where(~F.array_contains(declared, F.col("key_name"))))
    return k.groupBy("topic", "key_name").agg(
        F.count(F.lit(1)).alias("records"), F.min("record_time").alias("first_record_time"),
        F.max("record_time").alias("last_record_time"))


def schema_drift_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level JSON keys a feed's schema does not declare (new fields, wrong case)."""
    return _union([drift_keys(records(spark, tables_dir, f.name), f) for f in FEEDS])


def _late_condition(delay_us: int):
    return (F.col("event_time").isNotNull() & F.col("max_seen").isNotNull() &
            (F.col("event_time") <= F.col("max_seen") - F.expr(f"INTERVAL {int(delay_us)} MICROSECONDS")))


def with_max_seen(decoded: DataFrame) -> DataFrame:
    """Adds ``max_seen`` per record: the newest event time of its topic received before it.

    Order is the broker's: record time, then partition, then offset, per topic.
    ``decoded`` needs topic, partition, offset, record_time and event_time.
    """
    return prior_max(decoded, ["topic"], ["record_time", "partition", "offset"], "event_time",
                     bucket_on="record_time")


def _decoded_all(spark: SparkSession, tables_dir: str, keep, extra=None) -> DataFrame:
    parts = []
    for f in FEEDS:
        recs = records(spark, tables_dir, f.name)
        if extra:
            recs = extra(recs)
        d = decode(recs, f, keep=keep, coordinates=f.has_location, fields=("deviceId", "timestamp", "location"))
        bad_loc = ((F.col("latitude").isNull() | F.col("longitude").isNull()) if f.has_location
                   else F.lit(None).cast("boolean"))
        parts.append(d.select(*[("record_time" if c == "timestamp" else c) for c in keep], "deviceId",
                              F.col("timestamp").alias("event_time"), bad_loc.alias("_bad_loc")))
    return _union(parts)


def late_records(spark: SparkSession, tables_dir: str, delay_us: int = TWO_MINUTES_US) -> DataFrame:
    """Records whose event time trails the newest event time seen before them by the delay or more."""
    decoded = written(spark, _decoded_all(spark, tables_dir, ("topic", "partition", "offset", "timestamp")),
                      "late-records")
    r = with_max_seen(decoded)
    return r.where(_late_condition(delay_us)).select(
        "topic", "partition", "offset", "deviceId", "event_time", "max_seen",
        seconds_between(F.col("max_seen"), F.col("event_time")).alias("lag_seconds"))


def late_record_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records a 2-minute watermark may drop, with how far behind they were."""
    return late_records(spark, tables_dir)


def feed_quality_summary(spark: SparkSession, tables_dir: str, delay_us: int = TWO_MINUTES_US) -> DataFrame:
    """Per topic: volumes, copies, unreadable values, missing fields, devices, time range, late records."""
    configure(spark)

    def flag(recs):
        return recs.withColumn("_unreadable", F.col("value").isNull() | ~is_json_object(utf8_text(F.col("value"))))

    u = with_max_seen(written(spark, _decoded_all(
        spark, tables_dir, ("topic", "partition", "offset", "timestamp", "key", "_unreadable"), flag),
        "feed-quality"))
    g = u.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("key").alias("distinct_keys"),
        F.count(F.when(F.col("_unreadable"), 1)).alias("unreadable"),
        F.count(F.when(F.col("event_time").isNull(), 1)).alias("null_event_time"),
        F.count(F.when(F.col("deviceId").isNull(), 1)).alias("null_device"),
        F.when(F.count("_bad_loc") > 0, F.count(F.when(F.col("_bad_loc"), 1))).alias("bad_location"),
        F.count(F.when(_late_condition(delay_us), 1)).alias("late"),
        F.countDistinct("deviceId").alias("devices"),
        F.min("event_time").alias("first_event_time"), F.max("event_time").alias("last_event_time"))
    return g.select(
        "topic", "records", "distinct_keys", (F.col("records") - F.col("distinct_keys")).alias("duplicate_records"),
        "unreadable", "null_event_time", "null_device", "bad_location", "late", "devices",
        "first_event_time", "last_event_time")


def location_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location text and coordinates of every record of the location-bearing feeds."""
    return _union([rows(spark, tables_dir, f.name, keep=("topic", "partition", "offset"), location=True)
                   .select("topic", "partition", "offset", "deviceId", "location", "latitude", "longitude")
                   for f in LOCATION_FEEDS])


def split_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's location text split into latitude and longitude, as the landing does it."""
    return location_rows(spark, tables_dir).select(
        "topic", "partition", "offset", "location", "latitude", "longitude")


def format_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates written back as the wire's "(lat, lon)" text with six decimals."""
    return location_rows(spark, tables_dir).select(
        "topic", "partition", "offset", "latitude", "longitude",
        location_text(F.col("latitude"), F.col("longitude")).alias("location_text"))


def coordinate_range_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose coordinates are outside the globe or the (0, 0) placeholder."""
    r = location_rows(spark, tables_dir).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    problem = (F.when((F.col("latitude") < -90) | (F.col("latitude") > 90), "latitude_range")
               .when((F.col("longitude") < -180) | (F.col("longitude") > 180), "longitude_range")
               .when((F.col("latitude") == 0) & (F.col("longitude") == 0), "zero_point"))
    return (r.withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select("topic", "partition", "offset", "deviceId", "latitude", "longitude", "problem"))


def arrival_lag_profile(spark: SparkSession, tables_dir: str, delay_us: int = TWO_MINUTES_US) -> DataFrame:
    """How long records take to reach the broker: record time minus event time, per feed and hour.

    Approximate quantiles of the lag (merged before the shuffle), its maximum,
    and how many records arrived at least the watermark delay after their
    event time. Helps choose a watermark delay from data.
    """
    u = _decoded_all(spark, tables_dir, ("topic", "timestamp")).where(F.col("event_time").isNotNull())
    lag = seconds_between(F.col("record_time"), F.col("event_time"))
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], 10000)
    g = u.groupBy("topic", F.date_trunc("hour", "event_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"), q.alias("_q"), F.max(lag).alias("max_lag_seconds"),
        F.count(F.when(lag >= delay_us / 1_000_000, 1)).alias("over_delay"))
    return g.select("topic", "hour", "records", F.col("_q")[0].alias("p50_lag_seconds"),
                    F.col("_q")[1].alias("p90_lag_seconds"), F.col("_q")[2].alias("p99_lag_seconds"),
                    "max_lag_seconds", "over_delay")
