"""Enrichment joins: exact instant, time window, and latest-context (as-of).

All three work on decoded feed rows. The exact and window joins accept batch or
streaming inputs (watermarks are the caller's). The window join adds a time
bucket to the equality key so that one busy device is spread over many join
partitions instead of one; the as-of join in batch uses the same buckets, a
window inside each (device, bucket) and a small per-bucket carry table for the
context that lies in earlier buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MINUTE_US = 60_000_000
# Over how many buckets an as-of join spreads left rows that lack a key or a time.
UNMATCHED_BUCKETS = 1 << 16


def _us(ts: Column) -> Column:
    return F.unix_micros(ts)


def join_at(left: DataFrame, right: DataFrame, *, left_ts: str = "timestamp",
            right_ts: str = "timestamp", keys: Sequence[tuple[str, str]] = (),
            how: str = "inner") -> DataFrame:
    """Equi-join on exact event time (to the microsecond) plus optional key pairs.

    ``keys`` are ``(left column, right column)`` pairs, e.g. ``[("deviceId",
    "w_deviceId")]``. Column names must already be distinct on the two sides.
    NULL times and keys never match.
    """
    cond = F.col(left_ts) == F.col(right_ts)
    for lk, rk in keys:
        cond = cond & (F.col(lk) == F.col(rk))
    return left.join(right, cond, how)


VEHICLE_COLUMNS = ["deviceId", "timestamp", "latitude", "longitude", "speed", "direction"]
ENRICHED_COLUMNS = VEHICLE_COLUMNS + [
    "temperature", "weatherCondition", "emergency", "emergencyStatus"]


def enrich_exact(vehicle: DataFrame, weather: DataFrame, emergency: DataFrame, *,
                 by_device: bool = False) -> DataFrame:
    """Vehicle readings with the weather and emergency events of the same instant.

    One row per (vehicle, weather, emergency) triple with equal event time; with
    ``by_device`` the deviceId must match too. Inner: a reading lacking either
    context event at its instant is dropped. Both joins key on the vehicle's
    time, so the second join reuses the first one's partitioning.
    """
    v = vehicle.select(*VEHICLE_COLUMNS)
    w = weather.select(F.col("timestamp").alias("w_timestamp"),
                       F.col("deviceId").alias("w_deviceId"),
                       "temperature", "weatherCondition")
    e = emergency.select(F.col("timestamp").alias("e_timestamp"),
                         F.col("deviceId").alias("e_deviceId"),
                         F.col("type").alias("emergency"),
                         F.col("status").alias("emergencyStatus"))
    wk = [("deviceId", "w_deviceId")] if by_device else []
    ek = [("deviceId", "e_deviceId")] if by_device else []
    j = join_at(v, w, left_ts="timestamp", right_ts="w_timestamp", keys=wk)
    j = join_at(j, e, left_ts="timestamp", right_ts="e_timestamp", keys=ek)
    return j.select(*ENRICHED_COLUMNS)


def join_within(left: DataFrame, right: DataFrame, *, lookback_us: int,
                keys: Sequence[tuple[str, str]], left_ts: str = "timestamp",
                right_ts: str = "r_timestamp", how: str = "inner",
                bucket_us: int | None = None, keep_bucket: bool = False) -> DataFrame:
    """Pairs (l, r) with equal keys and ``l_ts - lookback <= r_ts <= l_ts``, both ends included.

    The right side is copied into every time bucket its row can be matched
    from (two buckets when the bucket equals the lookback) and joined on keys
    plus bucket, then the exact range is checked. The range condition on the two
    event-time columns also lets a streaming join evict state behind the
    watermarks.

    Narrow buckets copy each right row more often, but leave fewer pairs for the range
    check to drop. With ``keep_bucket`` the pairs keep their bucket (``_jb``), and a
    further join on the same keys with the same bucket width finds them already dealt
    by it: they are not shuffled again.
    """
    width = bucket_us or max(int(lookback_us), 1)
    lb = F.floor(_us(F.col(left_ts)) / F.lit(width))
    r_first = F.floor(_us(F.col(right_ts)) / F.lit(width))
    r_last = F.floor((_us(F.col(right_ts)) + F.lit(int(lookback_us))) / F.lit(width))
    l2 = left if "_jb" in left.columns else left.withColumn("_jb", lb)
    r2 = right.withColumn("_rb", F.explode(F.sequence(r_first, r_last)))
    if left.isStreaming:
        # Spark finds the state to evict from an interval between the two times, not from their microseconds.
        recent = F.col(right_ts) >= F.col(left_ts) - F.expr(f"INTERVAL {int(lookback_us)} MICROSECONDS")
    else:
        # Cheaper for each pair than an interval, which Spark adds by the calendar.
        recent = _us(F.col(right_ts)) >= _us(F.col(left_ts)) - F.lit(int(lookback_us))
    cond = (F.col("_jb") == F.col("_rb")) & (F.col(right_ts) <= F.col(left_ts)) & recent
    for lk, rk in keys:
        cond = cond & (F.col(lk) == F.col(rk))
    return l2.join(r2, cond, how).drop("_rb", *([] if keep_bucket else ["_jb"]))


def join_latest(left: DataFrame, right: DataFrame, *, keys: Sequence[str],
                right_ts: str, order: Sequence[str], payload: Sequence[str],
                left_ts: str = "timestamp", lookback_us: int | None = None,
                bucket_us: int | None = None) -> DataFrame:
    """For every left row, the right row with the same keys and the greatest time at or before it.

    ``right`` holds ``keys`` (same names as on the left), ``right_ts``, the
    tie-break columns ``order`` (greatest wins, NULL lowest) and the ``payload``
    columns to attach; its names other than the keys must not occur on the left.
    With ``lookback_us`` the match must also be no older than that. Every left
    row is kept once (left join); no match gives NULL right columns.

    Plan: left and right rows are unioned and windowed per (keys, time bucket),
    so the latest candidate inside a bucket comes from a running ``last``. The
    latest right row of all earlier buckets comes from a per-bucket maximum,
    carried forward over the (small) bucket table of each key, and joined back
    on (keys, bucket). With a lookback no longer than a bucket only the previous
    bucket can matter: right rows are copied into the next bucket too, and the
    window alone finds the match, in one pass. No group holds more than two
    buckets of one key, so a busy device does not end up in a single task. Left
    rows without a key or a time can match nothing; they are dealt over buckets of
    their own, which no right row has.
    """
    keys = list(keys)
    bucket_us = bucket_us or (lookback_us if lookback_us else 2 * MINUTE_US)
    extra = [c for c in payload if c not in order and c != right_ts]
    ctx_fields = [right_ts, *order, *extra]
    width = F.lit(int(bucket_us))
    left_cols = left.columns

    matchable = F.col(left_ts).isNotNull()
    for k in keys:
        matchable = matchable & F.col(k).isNotNull()
    spread = F.pmod(F.xxhash64(*left_cols), F.lit(UNMATCHED_BUCKETS)) - F.lit(1 << 62)
    lb = left.withColumn("_t", _us(F.col(left_ts))).withColumn(
        "_b", F.when(matchable, F.floor(F.col("_t") / width)).otherwise(spread))
    not_null = F.col(right_ts).isNotNull()
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    rr = (right.where(not_null)
          .withColumn("_t", _us(F.col(right_ts)))
          .withColumn("_b", F.floor(F.col("_t") / width))
          .withColumn("_ctx", F.struct(*[F.col(c) for c in ctx_fields])))

    bounded = lookback_us is not None and lookback_us <= bucket_us
    if bounded:
        # A match is at most one bucket back: copy each right row into its own bucket and
        # the next, and a single window per (keys, bucket) sees every candidate.
        rr = rr.withColumn("_b", F.explode(F.array(F.col("_b"), F.col("_b") + 1)))
    tagged_left = lb.withColumn("_tag", F.lit(1))
    tagged_right = rr.select(*keys, "_t", "_b", "_ctx", F.lit(0).alias("_tag"))
    u = tagged_left.unionByName(tagged_right, allowMissingColumns=True)
    w = (Window.partitionBy(*keys, "_b").orderBy("_t", "_tag", "_ctx")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    in_bucket = (u.withColumn("_cand", F.last("_ctx", ignorenulls=True).over(w))
                 .where(F.col("_tag") == 1).drop("_ctx", "_tag"))
    if bounded:
        joined = in_bucket.withColumn("_prev", F.lit(None).cast(in_bucket.schema["_cand"].dataType))
    else:
        per_bucket = rr.groupBy(*keys, "_b").agg(F.max("_ctx").alias("_ctx")).withColumn("_tag", F.lit(1))
        markers = (lb.where(matchable).select(*keys, "_b").distinct()
                   .withColumn("_tag", F.lit(0)))
        w2 = (Window.partitionBy(*keys).orderBy("_b", "_tag")
              .rowsBetween(Window.unboundedPreceding, -1))
        carry = (markers.unionByName(per_bucket, allowMissingColumns=True)
                 .withColumn("_prev", F.last("_ctx", ignorenulls=True).over(w2))
                 .where(F.col("_tag") == 0).select(*keys, "_b", "_prev"))
        joined = in_bucket.join(carry, [*keys, "_b"], "left")
    best = F.greatest(F.col("_cand"), F.col("_prev"))
    if lookback_us is not None:
        best = F.when(best[right_ts] >= F.col(left_ts) - F.expr(
            f"INTERVAL {int(lookback_us)} MICROSECONDS"), best)
    out = joined.withColumn("_best", best)
    return out.select(*[F.col(c) for c in left_cols],
                      F.col("_best")[right_ts].alias(right_ts),
                      *[F.col("_best")[c].alias(c) for c in payload if c != right_ts])
