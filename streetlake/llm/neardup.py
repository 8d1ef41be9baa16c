"""Near-duplicate groups by MinHash with tensored banding, confirmed on full shingle sets.

Table keys need many independent minhashes. Here two small collections of bands are computed, and each
pair of one band from either forms a key: 10 + 10 bands of 3 minhashes stand for 100 tables of 6, with
60 minhashes instead of 600. Two sets with similarity 0.85 share no key in about 1 of 7,000 cases.

1. Texts with equal shingle sets are one set from here on, so copies cost nothing further.
2. Sets that share a key, directly or through others, are a cluster of candidates.
3. Each cluster's full sets meet in one task, large clusters in pairs of blocks, and every pair in it is
   measured. Only the links that join two groups leave the task.
4. Components of those links are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetlake.llm.frames import saved, sized
from streetlake.llm.hashing import MULTIPLIER, mixed, word_hashes
from streetlake.operators.components import components

BANDS, ROWS = 10, 3
BLOCK = 2_000


def shingles(text: bytes | None, n_words: int) -> np.ndarray:
    """Sorted distinct hashes of the text's word windows; a shorter text is one window, no words none."""
    words = word_hashes().of(text)
    n = min(n_words, len(words))
    if not n:
        return words
    h = words[: len(words) - n + 1].copy()
    for i in range(1, n):
        h = h * MULTIPLIER + words[i: len(words) - n + 1 + i]
    return np.unique(mixed(h + np.uint64(n)))


def bands(shingle_set: np.ndarray) -> np.ndarray:
    """The ``2 * BANDS`` band hashes of a set that isn't empty."""
    count = 2 * BANDS * ROWS
    keys = np.random.RandomState(11).randint(0, 2**31, (count, 2)).astype(np.uint32)
    low = np.full(count, 0xFFFFFFFF, np.uint32)
    elements = (shingle_set >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(elements), 4096):
        hashed = elements[i:i + 4096] * (keys[:, :1] | np.uint32(1))
        hashed ^= hashed >> np.uint32(15)
        hashed *= keys[:, 1:] | np.uint32(1)
        np.minimum(low, hashed.min(axis=1), out=low)
    rows = low.astype(np.uint64).reshape(-1, ROWS)
    h = np.zeros(2 * BANDS, np.uint64)
    for i in range(ROWS):
        h = mixed(h * MULTIPLIER + rows[:, i])
    return h.view(np.int64)


def _signatures(docs: DataFrame, n_words: int) -> DataFrame:
    """``doc_id, n_shingles, digest, bands``; digest and bands are null for a text without words."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()), ("bands", pa.list_(pa.int64()))])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, banded = [], [], []
            for text in batch["text"].cast(pa.binary()):
                found = shingles(text.as_py(), n_words)
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                banded.append(bands(found) if len(found) else None)
            yield pa.record_batch([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                                   pa.array(banded, pa.list_(pa.int64()))], schema=schema)

    return docs.mapInArrow(sign, "doc_id long, n_shingles long, digest binary, bands array<long>")


def _candidates(sets: DataFrame) -> DataFrame:
    """``node, component``: clusters of sets connected by shared keys."""
    first = sets.select("set_id", F.posexplode(F.slice("bands", 1, BANDS)).alias("i", "x"), "bands")
    keys = first.select("set_id", "i", "x", F.posexplode(F.slice("bands", BANDS + 1, BANDS)).alias("j", "y"))
    keys = keys.select("set_id", F.xxhash64("i", "x", "j", "y").alias("key"))
    shared = keys.groupBy("key").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low != high")
    edges = keys.join(shared.select("key", "low"), "key").where("set_id != low").select(F.col("set_id").alias("a"), F.col("low").alias("b"))
    return components(edges)


def links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs at or above the similarity that join groups not joined before them: enough for the components."""
    sizes = np.array([len(s) for s in sets])
    _, number = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(number, kind="stable")
    holders = owner[order]
    ends = np.cumsum(np.bincount(number))
    starts = np.concatenate([[0], ends[:-1]])
    group, found, at = np.arange(len(sets)), [], 0
    for x, size in enumerate(sizes):
        mine = number[at:at + size]
        at += size
        mine = mine[ends[mine] - starts[mine] > 1]
        if not len(mine):
            continue
        common = np.bincount(np.concatenate([holders[a:b] for a, b in zip(starts[mine].tolist(), ends[mine].tolist())]), minlength=len(sets))
        near = np.flatnonzero((100 * common >= percent * (size + sizes - common)) & (group != group[x]))
        for y in near:
            if group[y] != group[x]:
                found.append((int(ids[x]), int(ids[y])))
                group[group == group[y]] = group[x]
    return found


def _confirmed(docs: DataFrame, clusters: DataFrame, n_words: int, percent: int) -> DataFrame:
    """Links ``a, b`` within clusters, from the full sets of their documents."""
    sizes = clusters.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    members = clusters.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    # Every two blocks meet in a task; a cluster of one block meets itself.
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.array_remove(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), F.col("block")))
    members = sized(saved(members.select("node", "component", "block", others.alias("others"))))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([shingles(t.as_py(), n_words).tobytes() for t in batch["text"].cast(pa.binary())], pa.binary())
            yield pa.record_batch([*(batch[c] for c in ("node", "component", "block", "others")), sets],
                                  names=["node", "component", "block", "others", "hashes"])

    sets = docs.join(members, F.col("doc_id") == F.col("node")).select("node", "component", "block", "others", "text").mapInArrow(
        hashed, "node long, component long, block long, others array<long>, hashes binary")
    met = sets.withColumn("other", F.explode("others")).select(
        "component", F.least("block", "other").alias("p"), F.greatest("block", "other").alias("q"), "node", "hashes")

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, ids, held = None, [], []

        def over() -> pd.DataFrame:
            return pd.DataFrame(links(np.array(ids), held, percent) if len(ids) > 1 else [], columns=["a", "b"], dtype="int64")

        for f in frames:
            for *now, node, hashes in zip(f["component"], f["p"], f["q"], f["node"], f["hashes"]):
                if now != key:
                    yield over()
                    key, ids, held = now, [], []
                ids.append(node)
                held.append(np.frombuffer(hashes, np.uint64))
        yield over()

    return met.repartition("component", "p", "q").sortWithinPartitions("component", "p", "q", "node").mapInPandas(measure, "a long, b long")


def near_duplicates(docs: DataFrame, *, n_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id, text``).

    Two documents are linked if their sets of ``n_words``-word shingles (A-Z lower-cased) have at least
    ``percent`` percent in common. ``component_id`` is the smallest id reachable over links, and the
    document that has it is ``kept``. A text without words is linked with nothing. Rows that share an id
    but not a text stand for all of them; a null id is linked with nothing and kept. An empty table
    gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signatures = saved(_signatures(docs, n_words))
    sets = saved(signatures.where("digest is not null and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("set_id"), F.first("bands").alias("bands")))
    clusters = _candidates(sets)
    groups = components(_confirmed(docs, clusters, n_words, percent))
    moved = groups.join(sets.select("digest", "set_id"), F.col("node") == F.col("set_id"), "right").select(
        F.col("digest").alias("of"), F.coalesce("component", "set_id").alias("component_id"))
    found = signatures.join(moved, F.col("digest") == F.col("of"), "left").withColumn(
        "component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
    return found.select("doc_id", "n_shingles", "component_id",
                        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def keep_one_each(docs: DataFrame, **settings: int) -> DataFrame:
    """The rows of ``docs``, unchanged, without those that repeat another: exactly one of each group stays.

    It is the one with the smallest id. Every row is compared by a number of its own, written with it once,
    so rows that repeat an id or have none are told apart.
    """
    rows = saved(docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")))
    found = near_duplicates(rows.select(F.col("number").alias("doc_id"), "row.text"), **settings)
    repeats = saved(found.where(~F.col("kept")).select(F.col("doc_id").alias("member"), F.col("component_id").alias("of")))
    groups = sized(saved(repeats.union(repeats.select("of", "of").distinct())))
    members = saved(rows.select("number", "row.doc_id").join(groups, F.col("number") == F.col("member")).select("number", "doc_id", "of"))
    stays = members.groupBy("of").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "number"))["number"].alias("stays"))
    gone = members.join(sized(saved(stays)), "of").where("number != stays").select("number")
    return rows.join(sized(saved(gone)), "number", "left_anti").select("row.*")
