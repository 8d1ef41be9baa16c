"""Session settings the jobs rely on, and the shared folder streaming jobs write under."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Runtime SQL settings every job sets before planning. Event time has no zone on
# the wire and is read as UTC, so hour and day buckets must be UTC as well.
_RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Pin UTC and adaptive execution (runtime re-planning, skew-join splitting)."""
    for key, value in _RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, landed datasets and lineage cuts go there, so that a
    lost executor or a restarted driver finds them again. A checkpoint folder
    set on the context (``setCheckpointDir``) is used the same way. On a local
    master with neither set (tests, a laptop) a fresh folder is created and set
    on the context; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; streaming jobs need a shared folder for "
            "their checkpoints and datasets"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="streetlake-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"


def written(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet under a fresh folder of the shared root and read it back.

    Used where a plan needs the same decoded rows twice (a running window and a
    summary of it): the raw records are read and parsed once, lineage is cut,
    and a lost executor re-reads the written files instead of re-parsing input.
    """
    path = f"{new_run_dir(spark, job)}/rows"
    df.write.parquet(path)
    return spark.read.parquet(path)


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, for plans that loop over a small table.

    A lost executor re-reads the files instead of repeating the work. Spark removes them once
    nothing refers to them if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint()
