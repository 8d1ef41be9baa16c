"""Where landed datasets and their checkpoints live, and how streaming writes are started."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

TWO_MINUTES = "2 minutes"


@dataclass(frozen=True)
class Lake:
    """A lake root: datasets under ``data/<name>``, progress under ``checkpoints/<name>``.

    The root is any Hadoop URI (``s3a://bucket/prefix``, ``hdfs://...``, a
    shared mount); checkpoints must sit on storage every executor and a
    restarted driver can reach. ``database`` names the catalog database that the
    lake's tables are registered in.
    """

    root: str
    database: str = "default"

    def data(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/data/{name}"

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/checkpoints/{name}"

    def tables(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/tables/{name}"

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """A landed dataset read by directory, so only committed files are seen."""
        return spark.read.parquet(self.data(name))


def start_trigger(writer, trigger: str | None):
    """``trigger`` is a processing-time interval such as "2 minutes", or None to run once
    over all available input and stop."""
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def land(df: DataFrame, lake: Lake, name: str, *, trigger: str | None = TWO_MINUTES,
         partition_by: tuple[str, ...] = (), query_name: str | None = None) -> StreamingQuery:
    """Append a stream to the Parquet dataset ``name``, with its own checkpoint.

    The file sink commits each micro-batch in its metadata log together with the
    checkpoint, so after any stop and restart each input record lands once.
    """
    w = (df.writeStream.format("parquet").outputMode("append")
         .option("path", lake.data(name))
         .option("checkpointLocation", lake.checkpoint(name)))
    if partition_by:
        w = w.partitionBy(*partition_by)
    if query_name:
        w = w.queryName(query_name)
    return start_trigger(w, trigger).start()


def await_all(spark: SparkSession, queries: list[StreamingQuery], poll_seconds: int = 5) -> None:
    """Wait until every query has stopped; on the first failure stop the rest and raise it.

    Only these queries are judged: a failure another query of the session
    reported earlier does not stop them.
    """
    try:
        while True:
            for q in queries:
                if q.exception() is not None:
                    raise q.exception()
            if not any(q.isActive for q in queries):
                return
            try:
                spark.streams.awaitAnyTermination(timeout=poll_seconds)
            except StreamingQueryException:
                pass  # whichever query it was, its own state is checked above
            spark.streams.resetTerminated()
    except BaseException:
        for q in queries:
            if q.isActive:
                q.stop()
        raise
