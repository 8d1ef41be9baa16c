"""The latest or first row of each key, merged associatively."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                   payload: Sequence[str], count_as: str | None = None,
                   earliest: bool = False) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (NULL lowest), as a plain aggregate.

    ``max`` over a struct of the order columns then the payload compares field
    by field, so partial aggregation happens before the shuffle and a hot key
    never has to be held whole by one task. ``count_as`` adds the group's row count.
    ``earliest`` takes the least row instead.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    packed = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)],
                      *[F.col(p).alias(f"_p_{p}") for p in payload])
    aggs = [(F.min(packed) if earliest else F.max(packed)).alias("_best")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_best._p_{p}").alias(p) for p in payload]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                  payload: Sequence[str]) -> DataFrame:
    """One row per key: the row with the least ``order`` (NULL lowest)."""
    return latest_per_key(df, keys, order, payload, earliest=True)
