"""Document fingerprints by Order MinHash: likeness under edits, not only under shared vocabulary.

Every k-mer of a text is numbered by its occurrence, so a multiset of k-mers becomes a set. For each of
the fingerprint's functions the few k-mers with the smallest hashes are taken, put back in text order,
and hashed together. Two fingerprints agree in a place only if the same k-mers were chosen and stand in
the same order, which makes their agreement follow the edit distance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetlake.llm.hashing import MULTIPLIER, mixed

K, PICKED, PLACES = 12, 2, 32
RESULT = ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]


@cache
def _multipliers(places: int) -> list[np.uint32]:
    return list(np.random.RandomState(7).randint(0, 2**31, places).astype(np.uint32) * np.uint32(2) + np.uint32(1))


def kmers(codes: np.ndarray, k: int = K) -> np.ndarray:
    """A hash of every k-mer of the code points; a shorter text is one k-mer."""
    k = min(k, len(codes))
    codes = codes.astype(np.uint64)
    h = codes[: len(codes) - k + 1].copy()
    for i in range(1, k):
        h *= MULTIPLIER
        h += codes[i: len(codes) - k + 1 + i]
    return mixed(h)


def fingerprint(text: str, *, k: int = K, picked: int = PICKED, places: int = PLACES) -> np.ndarray:
    """``places`` 32-bit numbers; all zero for an empty text."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    if not len(codes):
        return np.zeros(places, np.uint32)
    h = kmers(codes, k)
    # Sorted by k-mer and then position, the distance to the first of equals is the occurrence number.
    n, bits = len(h), np.uint64(len(h).bit_length())
    packed = (h << bits) | np.arange(n, dtype=np.uint64)
    packed.sort()
    at = (packed & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    new = np.empty(n, bool)
    new[0] = True
    np.not_equal(packed[1:] >> bits, packed[:-1] >> bits, out=new[1:])
    if not new.all():
        index = np.arange(n)
        occurrence = np.empty(n, np.uint64)
        occurrence[at] = index - np.maximum.accumulate(np.where(new, index, 0))
        h = mixed(h + occurrence * MULTIPLIER)
    low = (h >> np.uint64(32)).astype(np.uint32)
    picked, chosen = min(picked, n), np.empty((places, min(picked, n)), np.int64)
    scratch = np.empty(n, np.uint32)
    for j, key in enumerate(_multipliers(places)):
        np.multiply(low, key, out=scratch)
        for i in range(picked):
            chosen[j, i] = least = scratch.argmin()
            scratch[least] = np.uint32(0xFFFFFFFF)
    chosen.sort(axis=1)
    tuples = np.zeros(places, np.uint64)
    for i in range(picked):
        tuples = mixed(tuples * MULTIPLIER + h[chosen[:, i]])
    return (tuples >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of places in which two fingerprints agree."""
    return float((a == b).mean())


def fingerprints(docs: DataFrame, **settings: int) -> DataFrame:
    """``doc_id, fingerprint`` (hexadecimal) for every row of ``docs``; a null text counts as empty."""
    def each(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            yield pd.DataFrame({"doc_id": f["doc_id"], "fingerprint": [
                fingerprint(t or "", **settings).astype(">u4").tobytes().hex() for t in f["text"]]})

    return docs.select(F.col("doc_id").cast("string"), F.col("text").cast("string")).mapInPandas(each, "doc_id string, fingerprint string")


def _ranges(docs: DataFrame, rows_per_task: int) -> list[int]:
    """Ids that cut the documents into ranges of about ``rows_per_task`` rows."""
    n = docs.count() // rows_per_task
    cuts = docs.agg(F.percentile_approx("doc_id", [i / (n + 1) for i in range(1, n + 1)], 100 * (n + 1))).first()[0] if n else None
    return sorted(set(cuts or []))


def compare_with_next(docs: DataFrame, edit: Callable[[str, str], str], *, rows_per_task: int = 5_000, **settings: int) -> DataFrame:
    """Fingerprints of each text, of an edited text, and their likeness to each other and to the next text.

    Documents follow one another by descending ``doc_id``, the first after the last. ``edit(text, next
    text)`` gives the edited text. Texts are shuffled once, into ranges of ids; each range also gets
    the first document of the range after it. Null ids come last, equal ids in the order of their texts;
    a null text counts as empty, and a single document is its own next. An empty table gives no rows.

    Columns: ``doc_id, n_chars, edited, fingerprint, edited_fingerprint, near_edited, near_next``, where
    ``edited`` is the edited text's SHA-256.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    cuts = np.array(_ranges(docs, rows_per_task), np.int64)

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        # Descending: range 0 has the highest ids, null ids are in the last.
        found = len(cuts) - np.searchsorted(cuts, ids.fillna(0).to_numpy(np.int64), "left")
        return pd.Series(np.where(ids.isna(), len(cuts), found).astype(np.int32))

    docs = docs.withColumn("range", range_of("doc_id"))
    # The first document of each range, as many rows as ranges.
    first = sorted((r.range, r.top) for r in docs.groupBy("range").agg(F.max("doc_id").alias("top")).collect())
    before = {top: first[i - 1][0] for i, (_, top) in enumerate(first)}
    ranges = docs.sparkSession.createDataFrame([(t, r) for t, r in before.items()] or [], "top long, previous int")
    own, ahead = F.struct("range", F.lit(False).alias("ahead")), F.struct(F.col("previous").alias("range"), F.lit(True).alias("ahead"))
    rows = docs.join(F.broadcast(ranges), F.col("doc_id").eqNullSafe(F.col("top")), "left").select(
        "doc_id", "text", F.inline(F.when(F.col("previous").isNull(), F.array(own)).otherwise(F.array(own, ahead))))
    rows = rows.repartitionById(max(1, len(cuts) + 1), "range").sortWithinPartitions("range", "ahead", F.desc_nulls_last("doc_id"), "text")

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = None  # the last document, until its next one is seen

        def pair(a, b):
            (doc_id, text, own), (_, following, theirs) = a, b
            changed = edit(text, following)
            other = fingerprint(changed, **settings)
            hexed = lambda x: x.astype(">u4").tobytes().hex()
            return (doc_id, len(text), sha256(changed.encode()).hexdigest(), hexed(own), hexed(other), likeness(own, other), likeness(own, theirs))

        for f in frames:
            out = []
            for doc_id, text, part, ahead in zip(f["doc_id"], f["text"], f["range"], f["ahead"]):
                if waiting and waiting[0] != part:
                    waiting = None
                if ahead and not waiting:
                    continue
                now = (None if pd.isna(doc_id) else int(doc_id), text, fingerprint(text, **settings))
                if waiting:
                    out.append(pair(waiting[1], now))
                waiting = None if ahead else (part, now)
            yield pd.DataFrame(out, columns=RESULT).astype({"doc_id": "Int64"})

    return rows.mapInPandas(compare, "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
