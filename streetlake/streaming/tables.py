"""Parquet tables written from ``foreachBatch``, safe under replay.

``foreachBatch`` is at-least-once: after a failure Spark runs the same batch id
again. ``BatchTable`` keeps each batch's rows in a folder of its own
(``<column>=<id>``), so a replayed batch overwrites its own earlier output
instead of adding to it. ``CurrentTable`` holds the newest batch's rows only.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


class BatchTable:
    def __init__(self, path: str, column: str = "batch_id"):
        self.path = path.rstrip("/")
        self.column = column

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/{self.column}={int(batch_id)}")

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        df = _read(spark, self.path)
        if df is None:
            return None
        df = df.withColumn(self.column, F.col(self.column).cast("bigint"))
        return df if before is None else df.where(F.col(self.column) < before)


class CurrentTable:
    """A table that every micro-batch replaces as a whole.

    A batch writes its rows into a folder that no reader uses, and then one small file that names the folder and
    the batch. Readers take the folder of the newest batch, so they see one complete state, also after a batch that
    failed halfway. A run reuses ``FOLDERS`` folders in turn: old states don't pile up, and a reader has the time of
    two further batches to finish. A run never touches the folders of an earlier one; let the storage expire those.
    """

    FOLDERS = 3

    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self._run = uuid.uuid4().hex

    def replace(self, df: DataFrame, batch_id: int) -> None:
        folder = f"{self._run}-{batch_id % self.FOLDERS}"
        df.write.mode("overwrite").parquet(f"{self.path}/rows/{folder}")
        newest = df.sparkSession.range(1, numPartitions=1).select(
            F.lit(int(batch_id)).alias("batch_id"), F.lit(folder).alias("folder"))
        newest.write.mode("overwrite").parquet(f"{self.path}/newest/{folder}")

    def read(self, spark: SparkSession) -> DataFrame | None:
        newest = _read(spark, f"{self.path}/newest/*")
        if newest is None:
            return None
        return spark.read.parquet(f"{self.path}/rows/{newest.agg(F.max_by('folder', 'batch_id')).first()[0]}")
