"""Broker records: the shape a topic source delivers, read in batch or as a stream.

Every source yields the same columns (key, value, topic, partition, offset,
timestamp, timestampType), so decoding and landing do not care whether records
come from Kafka or from record dumps in files.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from streetlake.sources.feeds import Feed

RECORD_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)
RECORD_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_records(spark: SparkSession, tables_dir: str, feed: Feed) -> DataFrame:
    """Batch read of a feed's record table, with the fixed record schema (no inference)."""
    return spark.read.schema(RECORD_SCHEMA).parquet(table_path(tables_dir, feed.table)).select(*RECORD_COLUMNS)


@dataclass(frozen=True)
class FileSource:
    """Record dumps in Parquet, one table per feed under ``tables_dir``."""

    tables_dir: str
    max_files_per_trigger: int | None = None


@dataclass(frozen=True)
class KafkaSource:
    """A Kafka cluster. Needs the spark-sql-kafka connector on the classpath."""

    bootstrap_servers: str
    starting_offsets: str = "earliest"
    max_offsets_per_trigger: int | None = None
    options: dict = field(default_factory=dict)  # e.g. kafka.security.protocol

    def reader_options(self, topic: str) -> dict:
        opts = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": topic,
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": "true",
        }
        if self.max_offsets_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(self.max_offsets_per_trigger)
        opts.update(self.options)
        return opts


def _file_stream(spark: SparkSession, source: FileSource, feed: Feed) -> DataFrame:
    path = table_path(source.tables_dir, feed.table)
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if source.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(source.max_files_per_trigger))
    files = spark.read.schema(RECORD_SCHEMA).parquet(path).inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith("/" + path.rsplit("/", 1)[-1])
    if single_file:
        # A file stream watches a folder; a one-file table is watched through its parent.
        parent, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def read_record_stream(spark: SparkSession, source, feed: Feed) -> DataFrame:
    """Streaming read of one feed's records, from the earliest record on first start."""
    if isinstance(source, KafkaSource):
        df = spark.readStream.format("kafka").options(**source.reader_options(feed.topic)).load()
    elif isinstance(source, FileSource):
        df = _file_stream(spark, source, feed)
    else:
        raise TypeError(f"unsupported record source {source!r}")
    return df.select(*RECORD_COLUMNS)
