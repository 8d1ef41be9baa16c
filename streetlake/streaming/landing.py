"""Landing the five feeds and the enriched readings into the lake, as six streaming writes.

Each raw landing is stateless: records are decoded, locations split into
coordinates, and rows appended as they are, copies, late records and unreadable
values included. The enriched landing joins the vehicle, weather and emergency
streams on exact event time; the 2-minute watermark on each input lets the join
drop rows that arrive behind it and evict state it no longer needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streetlake.operators.joins import enrich_exact
from streetlake.session import configure, new_run_dir
from streetlake.sources.decode import decode
from streetlake.sources.feeds import ENRICHED_DATASET, FEEDS, Feed, feed
from streetlake.sources.records import FileSource, read_record_stream
from streetlake.streaming.lake import TWO_MINUTES, Lake, await_all, land


def with_lateness(df: DataFrame, delay: str = TWO_MINUTES, column: str = "timestamp") -> DataFrame:
    """Allow ``delay`` of event-time lateness: stateful operators downstream drop rows
    at or behind the watermark and evict state older than it; stateless ones keep all rows."""
    return df.withWatermark(column, delay)


def feed_stream(spark: SparkSession, source, f: Feed, watermark: str | None = TWO_MINUTES) -> DataFrame:
    """Stored rows of one feed as a stream, with an event-time watermark."""
    d = decode(read_record_stream(spark, source, f), f, keep=()).select(*f.stored_columns)
    return with_lateness(d, watermark) if watermark else d


def landed_stream(spark: SparkSession, lake: Lake, f: Feed, watermark: str | None = TWO_MINUTES) -> DataFrame:
    """A landed raw dataset read back as a stream (stored rows, already typed).

    The file source follows the landing's commit log, so each landed row is seen
    exactly once, also across restarts of either query.
    """
    schema = stored_schema(f)
    d = spark.readStream.schema(schema).parquet(lake.data(f.dataset))
    return with_lateness(d, watermark) if watermark else d


def stored_schema(f: Feed) -> T.StructType:
    """The typed schema of a landed dataset: stored columns, coordinates as doubles."""
    types = dict(f.fields)
    fields = [T.StructField(c, types.get(c, T.DoubleType()), True) for c in f.stored_columns]
    return T.StructType(fields)


def enriched_stream(spark: SparkSession, source, *, by_device: bool = False,
                    watermark: str = TWO_MINUTES, lake: Lake | None = None) -> DataFrame:
    """Vehicle readings joined to weather and emergency events of the same instant (and device).

    With ``lake`` the three inputs are the landed raw datasets instead of the
    topics, so records are decoded once for both the raw and the enriched data.
    """
    names = ("vehicle", "weather", "emergency")
    if lake is not None:
        v, w, e = (landed_stream(spark, lake, feed(n), watermark) for n in names)
    else:
        v, w, e = (feed_stream(spark, source, feed(n), watermark) for n in names)
    return enrich_exact(v, w, e, by_device=by_device)


def land_feed(spark: SparkSession, source, lake: Lake, name: str, trigger: str | None = TWO_MINUTES):
    """Start the raw landing of one feed into ``data/<dataset>``."""
    configure(spark)
    f = feed(name)
    return land(feed_stream(spark, source, f), lake, f.dataset, trigger=trigger)


def land_enriched(spark: SparkSession, source, lake: Lake, trigger: str | None = TWO_MINUTES, *,
                  by_device: bool = False, name: str = ENRICHED_DATASET, from_lake: bool = False):
    """Start the enriched landing; ``from_lake`` reads the landed raw datasets instead of the topics."""
    configure(spark)
    df = enriched_stream(spark, source, by_device=by_device, lake=lake if from_lake else None)
    return land(df, lake, name, trigger=trigger)


def run_city_streams(spark: SparkSession, source, lake: Lake, trigger: str | None = TWO_MINUTES, *,
                     enrich_from_lake: bool = False) -> dict:
    """Run the five raw landings and the enriched landing concurrently until they stop.

    The six writes commit to their own checkpoints, so they may stop at
    different points and each resumes from its own. The first failure stops the
    others and is raised. Returns the queries by dataset name.

    By default the enriched landing reads the topics itself, so it does not
    depend on the raw landings. With ``enrich_from_lake`` it reads the landed
    vehicle, weather and emergency datasets instead and every record is decoded
    once; it then trails the raw landings by up to one trigger. A run over
    available input only (``trigger=None``) starts it once the raw landings are done.
    """
    configure(spark)
    queries = {}
    try:
        for f in FEEDS:
            queries[f.dataset] = land_feed(spark, source, lake, f.name, trigger)
        if enrich_from_lake and trigger is None:
            await_all(spark, list(queries.values()))
        queries[ENRICHED_DATASET] = land_enriched(spark, source, lake, trigger, from_lake=enrich_from_lake)
        await_all(spark, list(queries.values()))
    finally:
        # A landing that can't start must not leave the earlier ones running.
        for query in queries.values():
            if query.isActive:
                query.stop()
    return queries


def dataset_rows(spark: SparkSession, lake: Lake, names) -> DataFrame:
    """Rows per landed dataset, counted from the committed files."""
    parts = [lake.read(spark, n).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(n).alias("dataset"), "rows") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Jobs over record tables in a folder: each run lands into a fresh folder under
# the shared root, processes all available input once and returns what landed.

def new_lake(spark: SparkSession, job: str) -> Lake:
    """A lake of its own for one run of a job, with a database of its own."""
    configure(spark)
    root = new_run_dir(spark, job)
    return Lake(root, database=root.rpartition("/")[2].replace("-", "_"))


def _land_one(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    lake = new_lake(spark, f"land-{name}")
    q = land_feed(spark, FileSource(tables_dir), lake, name, trigger=None)
    await_all(spark, [q])
    return lake.read(spark, feed(name).dataset)


def land_vehicle_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle records landed as stored rows (coordinates split, nothing dropped)."""
    return _land_one(spark, tables_dir, "vehicle")


def land_gps_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GPS records landed as decoded rows."""
    return _land_one(spark, tables_dir, "gps")


def land_traffic_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic-camera records landed as stored rows; snapshots kept as opaque text."""
    return _land_one(spark, tables_dir, "traffic")


def land_weather_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather records landed as stored rows."""
    return _land_one(spark, tables_dir, "weather")


def land_emergency_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emergency records landed as stored rows, heartbeats included."""
    return _land_one(spark, tables_dir, "emergency")


def land_enriched_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched stream (exact event time, devices mixed) landed and read back."""
    lake = new_lake(spark, "land-enriched")
    await_all(spark, [land_enriched(spark, FileSource(tables_dir), lake, trigger=None)])
    return lake.read(spark, ENRICHED_DATASET)


def land_enriched_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched stream matched on device and event time, landed and read back."""
    lake = new_lake(spark, "land-enriched-by-device")
    await_all(spark, [land_enriched(spark, FileSource(tables_dir), lake, trigger=None, by_device=True,
                                    name="enriched_by_device")])
    return lake.read(spark, "enriched_by_device")


def land_vehicle_by_day(spark: SparkSession, source, lake: Lake, trigger: str | None = TWO_MINUTES,
                        name: str = "vehicle_data_by_day"):
    """Vehicle stored rows plus ``event_date``, in one folder per UTC event date (NULL has its own)."""
    configure(spark)
    df = feed_stream(spark, source, feed("vehicle")).withColumn("event_date", F.to_date("timestamp"))
    return land(df, lake, name, trigger=trigger, partition_by=("event_date",))


def land_vehicle_data_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vehicle landing partitioned by event date, registered as a table and read through it."""
    from streetlake.streaming.catalog import register_dataset

    lake = new_lake(spark, "land-vehicle-by-day")
    await_all(spark, [land_vehicle_by_day(spark, FileSource(tables_dir), lake, trigger=None)])
    table = register_dataset(spark, lake, "vehicle_data_by_day", partitioned=True)
    return spark.table(table)


def city_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all six landings over the record tables; rows per landed dataset."""
    lake = new_lake(spark, "city-streams")
    run_city_streams(spark, FileSource(tables_dir), lake, trigger=None)
    return dataset_rows(spark, lake, [f.dataset for f in FEEDS] + [ENRICHED_DATASET])
