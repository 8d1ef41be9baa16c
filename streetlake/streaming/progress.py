"""Per-micro-batch progress of streaming queries as a table."""

from __future__ import annotations

import json
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

PROGRESS_SCHEMA = T.StructType([
    T.StructField("stream", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("batch_timestamp", T.StringType()),
    T.StructField("input_rows", T.LongType()),
    T.StructField("input_rows_per_second", T.DoubleType()),
    T.StructField("processed_rows_per_second", T.DoubleType()),
    T.StructField("batch_duration_ms", T.LongType()),
    T.StructField("state_rows", T.LongType()),
    T.StructField("state_memory_bytes", T.LongType()),
    T.StructField("rows_dropped_by_watermark", T.LongType()),
    T.StructField("watermark", T.StringType()),
])


def progress_row(name: str, progress: dict) -> tuple:
    ops = progress.get("stateOperators") or []
    return (
        name, int(progress["batchId"]), progress.get("timestamp"), int(progress.get("numInputRows") or 0),
        float(progress.get("inputRowsPerSecond") or 0.0), float(progress.get("processedRowsPerSecond") or 0.0),
        int((progress.get("durationMs") or {}).get("triggerExecution") or 0),
        sum(int(o.get("numRowsTotal") or 0) for o in ops),
        sum(int(o.get("memoryUsedBytes") or 0) for o in ops),
        sum(int(o.get("numRowsDroppedByWatermark") or 0) for o in ops),
        (progress.get("eventTime") or {}).get("watermark"),
    )


class ProgressLog(StreamingQueryListener):
    """Writes a row for every micro-batch of the session's streams to a table, as each batch ends.

    Spark itself keeps only a query's last batches, and only while the session lives.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._ended, self._change = set(), threading.Condition()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = json.loads(event.progress.json)
        name = progress.get("name") or progress["id"]
        row = self.spark.createDataFrame([progress_row(name, progress)], PROGRESS_SCHEMA)
        row.withColumn("query_id", F.lit(progress["id"])).coalesce(1).write.mode("append").parquet(self.path)

    def onQueryTerminated(self, event) -> None:
        with self._change:
            self._ended.add(str(event.runId))
            self._change.notify_all()

    def read(self, queries: dict[str, StreamingQuery], patience: float = 60.0) -> DataFrame:
        """The rows of ``queries`` by name, once all of those that have stopped are written."""
        stopped = {str(q.runId) for q in queries.values() if not q.isActive}
        with self._change:
            if not self._change.wait_for(lambda: stopped <= self._ended, patience):
                raise TimeoutError("progress of stopped streams was not written in time")
        names = self.spark.createDataFrame([(str(q.id), name) for name, q in queries.items()], "query_id string, stream string")
        rows = self.spark.read.parquet(self.path).drop("stream")
        return rows.join(F.broadcast(names), "query_id").select(*PROGRESS_SCHEMA.names)


@contextmanager
def logged_progress(spark: SparkSession, path: str) -> Iterator[ProgressLog]:
    """A progress log that listens to the session's streams while the block runs."""
    log = ProgressLog(spark, path)
    spark.streams.addListener(log)
    try:
        yield log
    finally:
        spark.streams.removeListener(log)
