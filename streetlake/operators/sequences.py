"""Ordered work per device without putting a device in one task.

Readings are cut into short time buckets. Work that needs order inside a bucket
uses a window over (device, bucket); what crosses a bucket boundary needs only
one summary row per bucket (first, last, counts), and those summaries are small
enough to order per device. A device that sends a third of all readings is then
spread over as many tasks as it has buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streetlake.functions.geo import haversine_km


def _bucket(ts: Column, width_us: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(int(width_us)))


def path_length_km(points: DataFrame, keys: Sequence[str], order: Sequence[str],
                   ts: str = "timestamp", bucket_us: int = 60_000_000) -> DataFrame:
    """Sum of haversine distances between consecutive points per key group.

    ``points`` has the ``keys``, the ``order`` columns (the first being the
    event time ``ts``), ``latitude`` and ``longitude``. Returns ``keys``,
    ``readings`` and ``distance_km`` (0.0 for one point).
    """
    keys = list(keys)
    p = points.withColumn("_b", _bucket(F.col(ts), bucket_us))
    w = Window.partitionBy(*keys, "_b").orderBy(*order)
    inner = (p.withColumn("_plat", F.lag("latitude").over(w))
             .withColumn("_plon", F.lag("longitude").over(w))
             .withColumn("_d", haversine_km(F.col("_plat"), F.col("_plon"),
                                            F.col("latitude"), F.col("longitude"))))
    pos = F.struct(*[F.col(c) for c in order], F.col("latitude"), F.col("longitude"))
    per_bucket = inner.groupBy(*keys, "_b").agg(
        F.count(F.lit(1)).alias("_n"),
        F.coalesce(F.sum("_d"), F.lit(0.0)).alias("_inner"),
        F.min(pos).alias("_first"), F.max(pos).alias("_last"))
    w2 = Window.partitionBy(*keys).orderBy("_b")
    cross = (per_bucket.withColumn("_prev", F.lag("_last").over(w2))
             .withColumn("_hop", F.coalesce(haversine_km(
                 F.col("_prev.latitude"), F.col("_prev.longitude"),
                 F.col("_first.latitude"), F.col("_first.longitude")), F.lit(0.0))))
    return cross.groupBy(*keys).agg(
        F.sum("_n").alias("readings"),
        (F.sum("_inner") + F.sum("_hop")).alias("distance_km"))


def gap_sessions(readings: DataFrame, keys: Sequence[str], ts: str, gap_us: int,
                 aggregates: dict[str, tuple[str, str]]) -> DataFrame:
    """Split each key's readings into sessions wherever the gap to the previous exceeds ``gap_us``.

    With buckets as wide as the gap, two readings of one bucket are always less
    than a gap apart, so a session can only start at a bucket's first reading;
    each bucket lies in one session. Per-bucket summaries are ordered per key to
    number the sessions, and sessions are assembled from bucket sums. A gap of
    exactly ``gap_us`` continues the session.

    ``aggregates`` maps an output name to ``(kind, column)``, where the kind is ``avg``, ``min`` or ``max``; returns
    ``keys``, ``session_start``, ``session_end``, ``readings`` and those aggregates.
    """
    keys = list(keys)
    b = readings.withColumn("_b", _bucket(F.col(ts), gap_us))
    sums = []
    for name, (kind, col) in aggregates.items():
        if kind == "avg":
            sums += [F.sum(col).alias(f"_s_{name}"), F.count(col).alias(f"_c_{name}")]
        elif kind in ("min", "max"):
            sums.append(getattr(F, kind)(col).alias(f"_s_{name}"))
        else:
            raise ValueError(f"unsupported session aggregate {kind!r}")
    per_bucket = b.groupBy(*keys, "_b").agg(
        F.min(ts).alias("_lo"), F.max(ts).alias("_hi"), F.count(F.lit(1)).alias("_n"), *sums)
    w = Window.partitionBy(*keys).orderBy("_b")
    prev_hi = F.lag("_hi").over(w)
    starts = per_bucket.withColumn(
        "_start", F.when(prev_hi.isNull() | (F.unix_micros(F.col("_lo")) - F.unix_micros(prev_hi) > gap_us),
                         1).otherwise(0))
    numbered = starts.withColumn("_sid", F.sum("_start").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    outs = [F.min("_lo").alias("session_start"), F.max("_hi").alias("session_end"),
            F.sum("_n").alias("readings")]
    for name, (kind, _) in aggregates.items():
        total = F.sum(f"_s_{name}") / F.sum(f"_c_{name}") if kind == "avg" else getattr(F, kind)(f"_s_{name}")
        outs.append(total.alias(name))
    return numbered.groupBy(*keys, "_sid").agg(*outs).drop("_sid")


def prior_max(rows: DataFrame, group: Sequence[str], order: Sequence[str], value: str,
              bucket_on: str, bucket_us: int = 60_000_000) -> DataFrame:
    """Adds ``max_seen``: the greatest non-NULL ``value`` among rows ordered strictly before each row.

    Order is ``order`` within ``group`` (the first order column, a timestamp,
    is ``bucket_on``). Inside a bucket a running window gives the prefix; the
    maximum of all earlier buckets comes from per-bucket maxima carried forward
    over the small bucket table, joined back on (group, bucket).
    """
    group = list(group)
    r = rows.withColumn("_b", _bucket(F.col(bucket_on), bucket_us))
    w = (Window.partitionBy(*group, "_b").orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, -1))
    inner = r.withColumn("_in", F.max(value).over(w))
    per_bucket = r.groupBy(*group, "_b").agg(F.max(value).alias("_bm"))
    w2 = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.withColumn("_before", F.max("_bm").over(w2)).drop("_bm")
    return (inner.join(carry, [*group, "_b"], "left")
            .withColumn("max_seen", F.greatest("_in", "_before"))
            .drop("_b", "_in", "_before"))


def runs_where(rows: DataFrame, keys: Sequence[str], order: Sequence[str], flag: str, ts: str,
               bucket_us: int = 600_000_000) -> DataFrame:
    """Numbers the runs of consecutive rows (per key, in ``order``) where ``flag`` is true.

    Returns the flagged rows with ``run_id``: equal within a run, increasing
    along the key's order. A run starts at a flagged row whose predecessor is
    not flagged (or that has none). Predecessors inside a bucket come from a
    window over (key, bucket); the predecessor of a bucket's first row is the
    last row of the key's previous non-empty bucket, taken from the small table
    of per-bucket first and last rows. Run numbers are the key's count of run
    starts so far: a prefix sum over bucket totals plus a running count inside
    the bucket.
    """
    keys = list(keys)
    b = rows.withColumn("_b", _bucket(F.col(ts), bucket_us))
    w = Window.partitionBy(*keys, "_b").orderBy(*order)
    marked = (b.withColumn("_prev", F.lag(flag).over(w))
              .withColumn("_first", F.col("_prev").isNull() & (F.row_number().over(w) == 1)))
    pos = F.struct(*[F.col(c) for c in order], F.col(flag).alias("_flag"))
    per_bucket = marked.groupBy(*keys, "_b").agg(
        F.min(pos)["_flag"].alias("_first_flag"), F.max(pos)["_flag"].alias("_last_flag"),
        F.count(F.when(F.col(flag) & ~F.col("_first") & ~F.col("_prev"), 1)).alias("_inner_starts"))
    wb = Window.partitionBy(*keys).orderBy("_b")
    per_bucket = (per_bucket
                  .withColumn("_first_starts", F.col("_first_flag") & ~F.coalesce(F.lag("_last_flag").over(wb),
                                                                                  F.lit(False)))
                  .withColumn("_starts", F.col("_inner_starts") + F.col("_first_starts").cast("int"))
                  .withColumn("_before", F.coalesce(F.sum("_starts").over(
                      wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                  .select(*keys, "_b", "_first_starts", "_before"))
    j = marked.join(per_bucket, [*keys, "_b"])
    start = F.when(F.col("_first"), F.col("_first_starts")).otherwise(
        F.col(flag) & ~F.coalesce(F.col("_prev"), F.lit(False)))
    running = F.sum(start.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = j.withColumn("run_id", F.col("_before") + running)
    return out.where(F.col(flag)).drop("_b", "_prev", "_first", "_first_starts", "_before")
