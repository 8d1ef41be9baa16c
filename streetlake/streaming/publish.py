"""Publishing encoded records to a broker or to record files, in batch or as a stream."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetlake.sources.encode import encode
from streetlake.sources.feeds import Feed


@dataclass(frozen=True)
class KafkaTarget:
    """Needs the spark-sql-kafka connector; records go to each row's ``topic``."""

    bootstrap_servers: str
    options: dict = field(default_factory=dict)


@dataclass(frozen=True)
class FileTarget:
    """Parquet files in the broker record shape (topic, key, value as binary)."""

    path: str


def _records(encoded: DataFrame) -> DataFrame:
    return encoded.select("topic", F.col("key").cast("binary").alias("key"),
                          F.col("value").cast("binary").alias("value"))


def publish(stored: DataFrame, feed: Feed, target, checkpoint: str | None = None):
    """Encode stored rows of ``feed`` and write them; a streaming frame needs ``checkpoint``."""
    recs = _records(encode(stored, feed))
    if isinstance(target, KafkaTarget):
        opts = {"kafka.bootstrap.servers": target.bootstrap_servers, **target.options}
        if recs.isStreaming:
            return (recs.writeStream.format("kafka").options(**opts)
                    .option("checkpointLocation", checkpoint).start())
        recs.write.format("kafka").options(**opts).save()
        return None
    if isinstance(target, FileTarget):
        if recs.isStreaming:
            return (recs.writeStream.format("parquet").option("path", target.path)
                    .option("checkpointLocation", checkpoint).start())
        recs.write.mode("append").parquet(target.path)
        return None
    raise TypeError(f"unsupported publish target {target!r}")
