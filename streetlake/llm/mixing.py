"""Mixing sources to target weights by Poisson replication.

Each source gets a mean repetition rate: its target share of the mixture over its share of the bytes.
A document's number of copies is the Poisson distribution with that mean, inverted at a uniform number
hashed from its id and text, so a rerun or a recomputed task makes the same copies. Rows equal in both are
told apart by their place in the input. Copies are then spread over the whole output by a hash of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetlake.llm.frames import saved, sized


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None, *, smoothing: float = 0.7, epochs: float = 1.0) -> DataFrame:
    """``source, rate``: how often a document of each source is repeated on average.

    ``weights`` has ``source, weight``; a source without a weight gets none of the mixture. Without
    ``weights`` a source's target is its size to the power ``smoothing``. ``epochs`` scales the mixture
    to a multiple of the input's bytes.
    """
    # The end of text counts as a byte, so that a source of empty texts has a size.
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("double").alias("size"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("size", F.lit(smoothing)))
    else:
        target = weights.select(F.col("source").alias("target"), F.col("weight").cast("double").alias("weight"))
        sizes = sizes.join(target, F.col("source").eqNullSafe(F.col("target")), "left").fillna(0.0, ["weight"])
    sizes = saved(sizes.select("source", "size", "weight"))
    total = sizes.agg(F.sum("size"), F.sum("weight")).first()
    bytes_per_weight = epochs * (total[0] or 0.0) / (total[1] or 1.0)
    return sizes.select("source", (F.col("weight") * bytes_per_weight / F.col("size")).alias("rate"))


def _distribution(rate: str) -> str:
    """Cumulative Poisson probabilities for 0, 1, 2, ... as far as a double can tell them from 1."""
    return f"""aggregate(sequence(1, CAST(ceil({rate} + 12 * sqrt({rate}) + 25) AS int)),
        named_struct('log', -{rate}, 'sums', array(exp(-{rate}))),
        (a, k) -> named_struct('log', a.log + ln({rate} / k),
                               'sums', a.sums || array(element_at(a.sums, -1) + exp(a.log + ln({rate} / k)))),
        a -> a.sums)"""


def mix(docs: DataFrame, weights: DataFrame | None = None, *, seed: int = 0, smoothing: float = 0.7, epochs: float = 1.0) -> DataFrame:
    """``docs`` with each row repeated 0, 1 or more times, in random order, plus ``mix_copy`` and ``mix_order``.

    ``docs`` needs ``doc_id, text, source``; all its columns are returned, except any already named like
    the two new ones. ``mix_copy`` numbers a row's copies from 0; rows are sorted by ``mix_order`` in
    each partition and dealt to partitions by it. A null source is a source. Each row gets a number
    of copies of its own, also among rows that share an id or a text. An empty table gives no rows.
    """
    docs = docs.drop("mix_copy", "mix_order")
    rates = repetition_rates(docs, weights, smoothing=smoothing, epochs=epochs).where("rate > 0")
    limits = saved(rates.select(F.col("source").alias("mix_source"), F.expr(_distribution("rate")).alias("mix_limits")))
    # Whole rows travel as one column, so that none of theirs can clash with those added here.
    docs = docs.select(F.struct("*").alias("given"), "source", F.xxhash64("doc_id", F.isnull("doc_id"), "text").alias("mix_key"), F.monotonically_increasing_id().alias("mix_place"))
    repeated = saved(docs.groupBy("mix_key").count().where("count > 1").select(F.col("mix_key").alias("mix_repeated")))
    place = F.when(F.col("mix_repeated").isNotNull(), F.col("mix_place"))
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "mix_key", place), 11) / F.lit(float(2**53))
    copies = F.size(F.filter("mix_limits", lambda p: p <= uniform))
    rows = docs.join(sized(repeated), F.col("mix_key") == F.col("mix_repeated"), "left")
    rows = rows.join(sized(limits), F.col("source").eqNullSafe(F.col("mix_source"))).withColumn("mix_copies", copies)
    rows = rows.where("mix_copies > 0").withColumn("mix_copy", F.explode(F.expr("sequence(0, mix_copies - 1)")))
    rows = rows.withColumn("mix_order", F.xxhash64(F.lit(seed + 1), "mix_key", place, "mix_copy"))
    return (rows.select("given.*", "mix_copy", "mix_order")
            .repartition("mix_order").sortWithinPartitions("mix_order"))
