"""The warehouse as a star for business reports: facts of vehicle readings, with a vehicle and a context dimension.

Keys are digests of what a dimension row stands for. So a vehicle or a context keeps its key however often the star is built
and whatever input is added, and facts get their keys without a look at the dimensions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streetlake.functions.text import utf8_text
from streetlake.operators.latest import first_per_key
from streetlake.plans.common import rows
from streetlake.plans.enrichment import LOOKBACK_US, latest_emergency, latest_weather
from streetlake.streaming.catalog import register_database
from streetlake.streaming.lake import Lake
from streetlake.streaming.landing import new_lake

FACTS, VEHICLES, CONTEXTS = "fact_readings", "dim_vehicle", "dim_context"
ATTRIBUTES = {"vehicle": ["make", "model", "year", "fuelType"], "gps": ["vehicleType"]}
CONTEXT = ["weatherCondition", "emergency", "emergencyStatus"]
READING = ["id", "deviceId", "timestamp", "latitude", "longitude", "speed"]
COPY_ORDER = ["record_time", "partition", "offset"]


def _key_of(*columns: str) -> Column:
    """A digest of the columns' values; JSON leaves out nulls, so these differ from every text."""
    return F.unhex(F.md5(F.to_json(F.struct(*columns))))


def _kept(spark: SparkSession, tables_dir: str, name: str, fields: list[str]) -> DataFrame:
    """The first copy of every record of a feed; ``id`` is the record's key."""
    r = rows(spark, tables_dir, name, keep=("key", "timestamp", "partition", "offset"), fields=fields)
    columns = ["partition", "offset", *[f for f in fields if f != "location"], *(["latitude", "longitude"] if "location" in fields else [])]
    return first_per_key(r, ["key"], COPY_ORDER, columns).withColumn("id", utf8_text(F.col("key"))).drop("key")


def vehicle_dimension(vehicle: DataFrame, gps: DataFrame) -> DataFrame:
    """One row per device with the latest value that was sent of each attribute, and one of nulls for readings without a device."""
    both = vehicle.unionByName(gps, allowMissingColumns=True).where("deviceId IS NOT NULL")
    names = [a for own in ATTRIBUTES.values() for a in own]
    latest = both.groupBy("deviceId").agg(*[
        F.max(F.when(F.col(a).isNotNull(), F.struct("timestamp", "partition", "offset", a)))[a].alias(a) for a in names])
    unknown = latest.sparkSession.range(1).select(*[F.lit(None).cast(latest.schema[c].dataType).alias(c) for c in latest.columns])
    return latest.union(unknown).select(_key_of("deviceId").alias("vehicle_key"), "*")


def build_star(spark: SparkSession, tables_dir: str, lake: Lake, lookback_us: int = LOOKBACK_US) -> dict[str, DataFrame]:
    """Write the star's three tables and point the catalog at them; returns the tables by name.

    Each build writes new folders. The dimensions are switched before the facts; earlier folders stay for readers that have
    started, until the storage expires them.
    """
    vehicle = _kept(spark, tables_dir, "vehicle", ["deviceId", "timestamp", "speed", "location", *ATTRIBUTES["vehicle"]])
    gps = _kept(spark, tables_dir, "gps", ["deviceId", "timestamp", *ATTRIBUTES["gps"]])
    weather = rows(spark, tables_dir, "weather", keep=(), fields=("id", "deviceId", "timestamp", "temperature", "weatherCondition"))
    emergency = rows(spark, tables_dir, "emergency", keep=(), fields=("id", "deviceId", "timestamp", "type", "status"))
    register_database(spark, lake)
    run = uuid.uuid4().hex

    def write(df: DataFrame, name: str) -> DataFrame:
        path = f"{lake.tables(name)}/run={run}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    # Facts are written with their context, from which the small context dimension is taken.
    facts = latest_emergency(latest_weather(vehicle.select(*READING), weather, lookback_us), emergency, lookback_us)
    facts = write(facts.select(*READING, _key_of("deviceId").alias("vehicle_key"), _key_of(*CONTEXT).alias("context_key"), *CONTEXT), "staged_readings")
    write(vehicle_dimension(vehicle.drop("id", "speed", "latitude", "longitude"), gps.drop("id")), VEHICLES)
    write(facts.select("context_key", *CONTEXT).distinct(), CONTEXTS)
    write(facts.drop("deviceId", *CONTEXT), FACTS)
    for name in (VEHICLES, CONTEXTS, FACTS):
        path = f"{lake.tables(name)}/run={run}"
        if spark.catalog.tableExists(lake.table(name)):
            spark.sql(f"ALTER TABLE {lake.table(name)} SET LOCATION '{path}'")
            spark.catalog.refreshTable(lake.table(name))
        else:
            spark.catalog.createTable(lake.table(name), path=path, source="parquet")
    return {name: spark.table(lake.table(name)) for name in (VEHICLES, CONTEXTS, FACTS)}


def business_view(star: dict[str, DataFrame]) -> DataFrame:
    """Every fact with the attributes of its vehicle and its context."""
    joined = star[FACTS].join(star[VEHICLES], "vehicle_key").join(star[CONTEXTS], "context_key")
    return joined.select(*READING, *[a for own in ATTRIBUTES.values() for a in own], *CONTEXT)


def build_warehouse_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the star of all records and read it as one table of readings with their vehicle, weather and emergency."""
    return business_view(build_star(spark, tables_dir, new_lake(spark, "star")))
