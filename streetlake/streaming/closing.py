"""Closing event-time state once a bounded input has been read to its end.

Append-mode aggregates and outer joins emit a window or an unmatched row only
once the watermark passes it, and the watermark moves only with newer input. For
input known to be complete, a marker row with an event time far in the future
moves every watermark past the data, so all windows close and all pending rows
are emitted. Marker rows carry ``_end = true`` and are filtered out before
anything is written.

The marker source is part of the plan from the start, but stays empty until the
input is used up (``land_to_end``). So the input may be read in any number of
micro-batches, and a run may stop and go on from its checkpoint. Input that comes
after the marker is late.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streetlake.streaming.lake import Lake, land

END_OF_INPUT = dt.datetime(9000, 1, 1)
# Join keys of marker rows must not be NULL: Spark infers "key IS NOT NULL" from an
# equi-join and may push it below the watermark, which would hide the marker.
MARKER_KEY = "\u0000end-of-input"


class InputEnd:
    """The end-of-input markers of one job, one folder for each of its inputs under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self._markers: dict[str, DataFrame] = {}

    def follow(self, stream: DataFrame, name: str, *, time_col: str = "timestamp",
               keys: tuple[str, ...] = ("deviceId",)) -> DataFrame:
        """``stream`` plus ``_end`` (false), unioned with the marker source of the input ``name``.

        The marker row has ``time_col`` at the far-future instant, ``MARKER_KEY`` in
        the ``keys`` columns present, and NULL elsewhere.
        """
        schema = T.StructType([*stream.schema.fields, T.StructField("_end", T.BooleanType(), False)])
        row = {**{k: MARKER_KEY for k in keys}, time_col: END_OF_INPUT, "_end": True}
        path = f"{self.folder}/{name}"
        self._markers[path] = self.spark.createDataFrame([tuple(row.get(f) for f in schema.names)], schema)
        # A file stream needs its folder to exist.
        self._markers[path].limit(0).write.mode("ignore").parquet(path)
        return stream.withColumn("_end", F.lit(False)).unionByName(self.spark.readStream.schema(schema).parquet(path))

    def declare(self) -> None:
        """Write the markers of all inputs, unless an earlier run did."""
        for path, marker in self._markers.items():
            if self.spark.read.schema(marker.schema).parquet(path).isEmpty():
                marker.coalesce(1).write.mode("append").parquet(path)


def land_to_end(spark: SparkSession, df: DataFrame, end: InputEnd, lake: Lake, name: str) -> None:
    """Land all available input of ``df``, then declare its end and land what that releases, in one run."""
    query = land(df, lake, name, trigger="0 seconds")
    try:
        query.processAllAvailable()
        end.declare()
        query.processAllAvailable()
    finally:
        query.stop()
