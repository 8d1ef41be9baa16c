"""Lake jobs over record tables: catalog registration, ad-hoc SQL, stream progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streetlake.session import new_run_dir
from streetlake.sources.feeds import FEEDS, feed
from streetlake.sources.records import FileSource
from streetlake.streaming.catalog import catalog_columns, discover_tables, register_lake
from streetlake.streaming.lake import await_all
from streetlake.streaming.landing import land_enriched, land_feed, land_vehicle_by_day, new_lake, run_city_streams
from streetlake.streaming.progress import logged_progress

# A lake query: per device and day, readings landed, enriched readings and the
# share taken in rain, joining the raw vehicle table to the enriched one.
DEVICE_DAY_SQL = """
WITH raw AS (
  SELECT deviceId, to_date(timestamp) AS day, count(*) AS readings
  FROM vehicle_data WHERE deviceId IS NOT NULL AND timestamp IS NOT NULL
  GROUP BY deviceId, to_date(timestamp)),
enriched AS (
  SELECT deviceId, to_date(timestamp) AS day, count(*) AS enriched_readings,
         avg(CASE WHEN weatherCondition = 'Rain' THEN 1.0 ELSE 0.0 END) AS rain_share
  FROM enriched_data GROUP BY deviceId, to_date(timestamp))
SELECT r.deviceId, r.day, r.readings, coalesce(e.enriched_readings, 0) AS enriched_readings, e.rain_share
FROM raw r LEFT JOIN enriched e ON r.deviceId = e.deviceId AND r.day = e.day
"""


def _landed_lake(spark: SparkSession, tables_dir: str, job: str):
    lake = new_lake(spark, job)
    queries = run_city_streams(spark, FileSource(tables_dir), lake, trigger=None)
    return lake, queries


def register_lake_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the six datasets, register each as a catalog table, and list their columns."""
    lake, _ = _landed_lake(spark, tables_dir, "lake-catalog")
    tables = register_lake(spark, lake)
    return catalog_columns(spark, tables)


def lake_sql_query(spark: SparkSession, tables_dir: str, sql: str = DEVICE_DAY_SQL,
                   args: dict | None = None) -> DataFrame:
    """Land and register the lake, then run SQL over its tables in place."""
    lake, _ = _landed_lake(spark, tables_dir, "lake-sql")
    register_lake(spark, lake)
    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(lake.database)
    try:
        return spark.sql(sql, args=args) if args else spark.sql(sql)
    finally:
        spark.catalog.setCurrentDatabase(before)


def discover_lake_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land a lake with plain and partitioned datasets, then find and register its tables without a list of names."""
    lake = new_lake(spark, "lake-discovery")
    source = FileSource(tables_dir)
    landings = [land_feed(spark, source, lake, f.name, trigger=None) for f in FEEDS if f.name != "vehicle"]
    landings += [land_vehicle_by_day(spark, source, lake, trigger=None, name=feed("vehicle").dataset),
                 land_enriched(spark, source, lake, trigger=None)]
    await_all(spark, landings)
    return discover_tables(spark, lake)


def stream_progress_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per micro-batch input rows, rates, state size and watermark drops of the six landings, logged as batches end."""
    with logged_progress(spark, f"{new_run_dir(spark, 'stream-progress')}/batches") as log:
        _, queries = _landed_lake(spark, tables_dir, "stream-progress")
        return log.read(queries)
