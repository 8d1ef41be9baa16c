"""Registering lake datasets as catalog tables, so SQL can query the lake in place."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streetlake.sources.feeds import ENRICHED_DATASET, FEEDS
from streetlake.streaming.lake import Lake

LAKE_DATASETS = tuple(f.dataset for f in FEEDS) + (ENRICHED_DATASET,)


def _plain(path: str) -> str:
    """A path as the catalog may or may not write it: local files with or without their scheme."""
    return re.sub("^file:/+", "/", path).rstrip("/")


def define_table(spark: SparkSession, table: str, path: str, partitioned: bool = False) -> None:
    """Define ``table`` over the Parquet files of ``path``, or bring its columns and partitions up to date.

    Only the definition changes, never the data. A table of that name over
    another place is not re-pointed, and one that owns its files is not replaced,
    since dropping it would delete them: both are errors.
    """
    if spark.catalog.tableExists(table):
        place = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").collect()
        if not place or _plain(place[-1].data_type) != _plain(path):
            raise ValueError(f"table {table} exists over another place than {path}")
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"table {table} owns its files")
        spark.sql(f"DROP TABLE {table}")
    spark.catalog.createTable(table, path=path, source="parquet", mergeSchema="true")
    if partitioned:
        spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)


def register_database(spark: SparkSession, lake: Lake) -> None:
    """Make the lake's database unless it exists."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {lake.database} LOCATION '{lake.root.rstrip('/')}/database'")


def register_dataset(spark: SparkSession, lake: Lake, name: str, partitioned: bool = False) -> str:
    """The catalog table of one dataset, named as the dataset, in the lake's database (made if need be)."""
    register_database(spark, lake)
    define_table(spark, lake.table(name), lake.data(name), partitioned)
    return lake.table(name)


def register_lake(spark: SparkSession, lake: Lake, names=LAKE_DATASETS) -> list[str]:
    """One catalog table per landed dataset."""
    return [register_dataset(spark, lake, n) for n in names]


def refresh_lake(spark: SparkSession, lake: Lake, names=LAKE_DATASETS) -> None:
    """Make files landed since registration visible to SQL."""
    for n in names:
        spark.catalog.refreshTable(lake.table(n))


def find_datasets(spark: SparkSession, lake: Lake) -> DataFrame:
    """``dataset, partition_by, partitions`` of every folder under the data root that holds Parquet files.

    Folders named ``column=value`` are partitions; ``partition_by`` lists their
    columns in folder order. Spark lists the files, and reads none of them.
    """
    root = _plain(lake.data(""))
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(root))
    steps = F.split(F.substring_index("path", f"{re.sub('^[a-z0-9]+://[^/]*', '', root)}/", -1), "/")
    inner = F.slice(steps, 2, F.greatest(F.size(steps) - 2, F.lit(0)))
    folders = files.select(steps[0].alias("dataset"), F.size(steps).alias("depth"),
                           F.filter(inner, lambda x: x.contains("=")).alias("at")).where("depth > 1")
    columns = F.transform("at", lambda x: F.substring_index(x, "=", 1))
    return folders.distinct().groupBy("dataset").agg(
        F.max_by(columns, F.size("at")).alias("partition_by"),
        F.countDistinct(F.when(F.size("at") > 0, F.col("at"))).alias("partitions"))


def discover_tables(spark: SparkSession, lake: Lake) -> DataFrame:
    """Register every dataset folder of the lake, and report each table.

    Crawling again picks up new folders, columns, partitions and files. The loop
    runs over datasets, not over their files. Columns of the result:
    ``table_name, column_count, partition_columns, partitions, row_count``.
    """
    reports = []
    for d in find_datasets(spark, lake).orderBy("dataset").collect():
        table = register_dataset(spark, lake, d.dataset, bool(d.partition_by))
        rows = spark.table(table)
        reports.append(rows.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(d.dataset).alias("table_name"), F.lit(len(rows.columns)).alias("column_count"),
            F.lit(",".join(d.partition_by)).alias("partition_columns"),
            F.lit(d.partitions).cast("bigint").alias("partitions"), "row_count"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def catalog_columns(spark: SparkSession, tables) -> DataFrame:
    """One row per table and column: name as stored, 1-based ordinal, Spark SQL type name."""
    rows = []
    for t in tables:
        for i, f in enumerate(spark.table(t).schema.fields, start=1):
            rows.append((t.rpartition(".")[2], f.name, i, f.dataType.simpleString()))
    schema = T.StructType([T.StructField("table_name", T.StringType()),
                           T.StructField("column_name", T.StringType()),
                           T.StructField("ordinal", T.IntegerType()),
                           T.StructField("data_type", T.StringType())])
    return spark.createDataFrame(rows, schema)
