"""Lineage cuts and size-checked broadcasts shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetlake.session import shared_root

BROADCAST_ROWS = 200_000


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    A lost executor re-reads the files instead of repeating the work. Spark removes them once
    nothing refers to them if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint()


def sized(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """A saved narrow table, marked for broadcast only if it has at most ``max_rows`` rows.

    Beyond that the planner joins it by shuffling, and splits skewed keys.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
