"""Incremental, exactly-once load of the enriched dataset into a warehouse table.

The enriched dataset is read as a file stream with the column types its catalog
table declares; each micro-batch carries only files not loaded before (progress
is in the load's own checkpoint). A batch is written into its own
``load_batch=<id>`` folder of the target, replacing that folder when the batch
is replayed, so the target never holds a row twice. The target is a catalog table
partitioned by ``load_batch``; each batch adds its partition.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetlake.session import configure
from streetlake.sources.feeds import ENRICHED_DATASET
from streetlake.sources.records import FileSource
from streetlake.streaming.catalog import define_table, register_dataset
from streetlake.streaming.lake import Lake, await_all, start_trigger
from streetlake.streaming.landing import land_enriched, new_lake
from streetlake.streaming.tables import BatchTable


WAREHOUSE_TABLE = "enriched_warehouse"


def load_warehouse(spark: SparkSession, lake: Lake, *, target: str | None = None, trigger: str | None = None,
                   name: str = WAREHOUSE_TABLE, dataset: str = ENRICHED_DATASET, max_files: int | None = None,
                   on_load: Callable[[DataFrame], None] | None = None):
    """Start the incremental load of a registered enriched dataset into the table ``name``.

    ``target`` is the folder of the table's files; by default it lies in the lake. A load takes at most ``max_files``
    landed files. ``on_load`` is called with a load's rows once the table has them; a load that fails before
    it returns is repeated, and so is the call.
    """
    configure(spark)
    target = target or lake.tables(name)
    schema = spark.table(lake.table(dataset)).schema
    reader = spark.readStream.schema(schema)
    source = (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(lake.data(dataset))
    out = BatchTable(target, column="load_batch")

    def process(batch: DataFrame, batch_id: int) -> None:
        out.write(batch, batch_id)
        if spark.catalog.tableExists(lake.table(name)):
            spark.sql(f"ALTER TABLE {lake.table(name)} ADD IF NOT EXISTS PARTITION (load_batch = {int(batch_id)})")
            spark.catalog.refreshTable(lake.table(name))
        else:
            define_table(spark, lake.table(name), target, partitioned=True)
        if on_load:
            on_load(batch)

    w = source.writeStream.foreachBatch(process).option("checkpointLocation", lake.checkpoint(name))
    return start_trigger(w, trigger).start()


def load_enriched_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the enriched stream, register it, load it into the warehouse table and read that back."""
    lake = new_lake(spark, "warehouse")
    await_all(spark, [land_enriched(spark, FileSource(tables_dir), lake, trigger=None)])
    register_dataset(spark, lake, ENRICHED_DATASET)
    await_all(spark, [load_warehouse(spark, lake)])
    return spark.table(lake.table(WAREHOUSE_TABLE)).withColumn("load_batch", F.col("load_batch").cast("bigint"))
