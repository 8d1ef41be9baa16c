"""Changes to a landed dataset beside its running landing: files merged, rows added.

The landing's files and its commit log are never touched. A change writes its rows into a folder of its own and then
publishes a version: one small file that lists the folders that now belong to the dataset, and the landed files
that they stand for. Readers take the newest version and all landed files it doesn't replace. So a change takes effect at
once, one that fails halfway is never seen, and what the landing adds later is read too. Let one change run at a time.

Replaced files stay where they are, for readers that have started; let the storage expire them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetlake.operators.joins import enrich_exact
from streetlake.session import configure
from streetlake.sources.feeds import ENRICHED_DATASET, feed
from streetlake.streaming.lake import Lake
from streetlake.streaming.tables import BatchTable

FILE_BYTES = 128 << 20


def _versions(lake: Lake, name: str) -> BatchTable:
    return BatchTable(f"{lake.root.rstrip('/')}/versions/{name}", "version")


def _added(lake: Lake, name: str) -> str:
    return f"{lake.root.rstrip('/')}/added/{name}"


def _newest(spark: SparkSession, lake: Lake, name: str) -> tuple[int, DataFrame | None]:
    """Number and rows of the newest version: a ``folder`` of the dataset, or a ``landed`` file that is replaced."""
    table = _versions(lake, name).read(spark)
    if table is None:
        return -1, None
    number = table.agg(F.max("version")).first()[0]
    return number, table.where(F.col("version") == number).select("folder", "landed")


def _publish(lake: Lake, name: str, number: int, rows: DataFrame) -> None:
    _versions(lake, name).write(rows.coalesce(1), number)


def _listed(spark: SparkSession, paths: list[str], base: str, by: str | None) -> DataFrame:
    """``part, path, length`` of Parquet files, as Spark lists them; ``part`` is the value of the partition column ``by``."""
    files = spark.read.format("binaryFile").option("basePath", base).option("pathGlobFilter", "*.parquet").load(paths)
    part = F.col(by).cast("string") if by else F.lit(None).cast("string")
    return files.select(part.alias("part"), "path", "length")


def _files(spark: SparkSession, lake: Lake, name: str, by: str | None) -> DataFrame:
    """``part, path, length, folder`` of the files the dataset consists of; ``folder`` is null for landed ones."""
    _, version = _newest(spark, lake, name)
    files = _listed(spark, [lake.data(name)], lake.data(name), by)
    if version is None:
        return files.withColumn("folder", F.lit(None).cast("string"))
    files = files.join(version.select(F.col("landed").alias("path")), "path", "left_anti").select("part", "path", "length", F.lit(None).cast("string").alias("folder"))
    folders = [r.folder for r in version.where("folder IS NOT NULL").collect()]
    if not folders:
        return files
    return files.union(_listed(spark, folders, _added(lake, name), by).withColumn("folder", F.regexp_extract("path", "^(.*)/", 1)))


def _folders(spark: SparkSession, lake: Lake, name: str, run: str) -> DataFrame:
    """Version rows for the folders with files that a run has written, spelled as Spark lists them."""
    files = _listed(spark, [run], _added(lake, name), None)
    return files.select(F.regexp_extract("path", "^(.*)/", 1).alias("folder"), F.lit(None).cast("string").alias("landed")).distinct()


def _read(spark: SparkSession, lake: Lake, name: str, landed: list[str], folders: list[str]) -> DataFrame:
    """The rows of some landed files and added folders."""
    schema = lake.read(spark, name).schema
    out = spark.createDataFrame([], schema)
    for paths, base in ((landed, lake.data(name)), (folders, _added(lake, name))):
        if paths:
            out = out.union(spark.read.schema(schema).option("basePath", base).parquet(*paths).select(*schema.names))
    return out


def read_current(spark: SparkSession, lake: Lake, name: str) -> DataFrame:
    """All rows of a dataset: what landed, with merged files in place of the small ones, and rows added later."""
    _, version = _newest(spark, lake, name)
    if version is None:
        return lake.read(spark, name)
    folders = [r.folder for r in version.where("folder IS NOT NULL").collect()]
    if version.where("landed IS NOT NULL").isEmpty():
        return lake.read(spark, name).union(_read(spark, lake, name, [], folders))
    landed = [r.path for r in _files(spark, lake, name, None).where("folder IS NULL").select("path").collect()]
    return _read(spark, lake, name, landed, folders)


def compact(spark: SparkSession, lake: Lake, name: str, by: str | None = None, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge a dataset's small files into files of about ``file_bytes``; one row per value of ``by``: rows and files.

    ``by`` is the dataset's partition column, if it has one. Only partitions with files landed since their last merge, and
    with more files than their size needs, are rewritten. Returns ``<by>, row_count, files_before, files_after``.
    """
    configure(spark)
    before = _files(spark, lake, name, by)
    needed = F.ceil(F.sum("length") / file_bytes).cast("int")
    parts = before.groupBy("part").agg(F.count(F.lit(1)).alias("files"), needed.alias("needed"), F.count(F.when(F.col("folder").isNull(), 1)).alias("fresh"))
    counted = {r.part: r.files for r in parts.collect()}
    small = parts.where("fresh > 0 AND files > needed").select("part", "needed").collect()
    if small:
        _rewrite(spark, lake, name, by, before, {r.part: r.needed for r in small})
    after = {r.part: r.n for r in _files(spark, lake, name, by).groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect()}
    files = spark.createDataFrame([(p, n, after.get(p, 0)) for p, n in counted.items()], "part string, files_before long, files_after long")
    rows = read_current(spark, lake, name)
    value = F.col(by) if by else F.lit(None).cast("string")
    rows = rows.groupBy(value.alias(by or "part_value")).agg(F.count(F.lit(1)).alias("row_count"))
    out = rows.join(F.broadcast(files), F.col(by or "part_value").cast("string").eqNullSafe(F.col("part")))
    return out.select(*([by] if by else []), "row_count", "files_before", "files_after")


def _rewrite(spark: SparkSession, lake: Lake, name: str, by: str | None, files: DataFrame, needed: dict[str | None, int]) -> None:
    number, version = _newest(spark, lake, name)
    first, wanted = 0, []
    for part, n in needed.items():
        wanted.append((part, n, first))
        first += n
    wanted = F.broadcast(spark.createDataFrame(wanted, "wanted string, needed int, first int"))
    old = files.join(wanted, F.col("part").eqNullSafe(F.col("wanted"))).select("path", "folder").collect()
    landed, folders = [r.path for r in old if r.folder is None], sorted({r.folder for r in old if r.folder})

    rows = _read(spark, lake, name, landed, folders)
    value = F.col(by).cast("string") if by else F.lit(None).cast("string")
    dealt = rows.join(wanted, value.eqNullSafe(F.col("wanted"))).withColumn("file", F.expr("first") + F.pmod(F.xxhash64(*rows.columns), "needed").cast("int"))
    target = f"{_added(lake, name)}/run={uuid.uuid4().hex}"
    writer = dealt.repartitionById(first, "file").select(*rows.columns).write
    (writer.partitionBy(by) if by else writer).parquet(target)

    new = _folders(spark, lake, name, target).union(spark.createDataFrame([(None, p) for p in landed], "folder string, landed string"))
    if version is not None:
        new = new.union(version.where(F.col("folder").isNull() | ~F.col("folder").isin(folders)))
    _publish(lake, name, number + 1, new)


def backfill_enriched(spark: SparkSession, lake: Lake, *, since: str | None = None, before: str | None = None) -> DataFrame:
    """Add the enriched readings that the stream dropped as late; returns ``event_date, rows_added``.

    The vehicle, weather and emergency datasets are joined again, and every row that the enriched dataset has fewer
    times than the join is added that many times. ``since`` and ``before`` bound the event times that are compared. The
    enriched landing must have read all that the raw landings have; while they run, keep ``before`` behind its watermark.
    """
    configure(spark)
    number, version = _newest(spark, lake, ENRICHED_DATASET)

    def within(name: str) -> DataFrame:
        rows = read_current(spark, lake, name)
        for bound, holds in ((since, F.col("timestamp") >= F.lit(since)), (before, F.col("timestamp") < F.lit(before))):
            rows = rows.where(holds) if bound else rows
        return rows

    wanted = enrich_exact(*(within(feed(n).dataset) for n in ("vehicle", "weather", "emergency")))
    target = f"{_added(lake, ENRICHED_DATASET)}/run={uuid.uuid4().hex}"
    wanted.exceptAll(within(ENRICHED_DATASET)).write.parquet(target)
    added = spark.read.schema(wanted.schema).parquet(target)
    if not added.isEmpty():
        folders = _folders(spark, lake, ENRICHED_DATASET, target)
        _publish(lake, ENRICHED_DATASET, number + 1, folders if version is None else version.union(folders))
    return added.groupBy(F.to_date("timestamp").alias("event_date")).agg(F.count(F.lit(1)).alias("rows_added"))
