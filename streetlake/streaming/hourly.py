"""The hourly city report, kept up to date with every warehouse load.

The report table is partitioned by hour. A load recomputes the hours that its rows fall into, from all loads, and
overwrites just their partitions. The load counts as done only after that, so a failure in between repeats both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetlake.functions.timecols import hour_of
from streetlake.sources.records import FileSource
from streetlake.streaming.catalog import register_dataset
from streetlake.streaming.lake import Lake, await_all
from streetlake.streaming.landing import land_enriched, new_lake
from streetlake.streaming.warehouse import WAREHOUSE_TABLE, load_warehouse

REPORT_TABLE = "hourly_city_report"
REPORT_COLUMNS = "readings BIGINT, devices BIGINT, avg_speed DOUBLE, avg_temperature DOUBLE, emergency_devices BIGINT, hour TIMESTAMP"


def hourly_report(enriched: DataFrame) -> DataFrame:
    """Per UTC hour: enriched readings, devices, mean speed and temperature, and devices with an active emergency."""
    return enriched.groupBy(hour_of(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.countDistinct("deviceId").alias("devices"), F.avg("speed").alias("avg_speed"),
        F.avg("temperature").alias("avg_temperature"),
        F.countDistinct(F.when(F.col("emergencyStatus") == "Active", F.col("deviceId"))).alias("emergency_devices"))


def refresh_hours(loaded: DataFrame, lake: Lake, warehouse: str = WAREHOUSE_TABLE, report: str = REPORT_TABLE) -> None:
    """Recompute the report's hours that ``loaded`` has rows in; all others keep their files."""
    # The batch's own session, so that the overwrite mode doesn't reach the caller's.
    spark = loaded.sparkSession
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {lake.table(report)} ({REPORT_COLUMNS}) USING parquet "
              f"PARTITIONED BY (hour) LOCATION '{lake.tables(report)}'")
    hours = [r.hour for r in loaded.select(hour_of(F.col("timestamp")).alias("hour")).distinct().collect()]
    if not hours:
        return
    spark.catalog.refreshTable(lake.table(warehouse))
    # The range lets the scan skip files and row groups of other days.
    rows = spark.table(lake.table(warehouse)).where(
        (F.col("timestamp") >= F.lit(min(hours))) & (F.col("timestamp") < F.lit(max(hours)) + F.expr("INTERVAL 1 HOUR"))
        & hour_of(F.col("timestamp")).isin(hours))
    columns = spark.table(lake.table(report)).columns
    hourly_report(rows).select(*columns).coalesce(1).write.insertInto(lake.table(report), overwrite=True)


def load_and_report(spark: SparkSession, lake: Lake, dataset: str, *, trigger: str | None = None, max_files: int | None = None):
    """Start loading ``dataset`` into the warehouse table, with the report refreshed after each load."""
    return load_warehouse(spark, lake, dataset=dataset, trigger=trigger, max_files=max_files, on_load=lambda batch: refresh_hours(batch, lake))


def refresh_warehouse_reports(spark: SparkSession, tables_dir: str, loads: int = 3) -> DataFrame:
    """Land the enriched readings, load them in several steps, and read the report that the loads kept current."""
    lake, dataset = new_lake(spark, "hourly-report"), "enriched_by_device"
    await_all(spark, [land_enriched(spark, FileSource(tables_dir), lake, trigger=None, by_device=True, name=dataset)])
    register_dataset(spark, lake, dataset)
    files = len(lake.read(spark, dataset).inputFiles())
    await_all(spark, [load_and_report(spark, lake, dataset, max_files=max(1, -(-files // loads)))])
    spark.catalog.refreshTable(lake.table(REPORT_TABLE))
    return spark.table(lake.table(REPORT_TABLE)).select("hour", "readings", "devices", "avg_speed", "avg_temperature", "emergency_devices")
