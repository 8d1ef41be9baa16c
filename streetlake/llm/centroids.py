"""Centroid clustering over vectors laid out along a space-filling curve.

Components become whole numbers, so sums, distances and ties are exact and don't depend on how rows are dealt.
Vectors are ordered along a Hilbert curve through the components in which the first centroids differ most, and
stored in blocks, each with its box: the least and greatest value of every component. In each round a block is
compared only with the centroids that can be nearest to a point of its box. If just one can, the block's stored
sum is used and its vectors are not looked at.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetlake.session import written

BLOCK = 64  # vectors in a row of blocks; small, since tasks get thousands of rows at once
CURVE_AXES, CURVE_BITS = 8, 8
# Components are held within this bound, so that the distance of 64 components fits into a long.
LARGEST = 1 << 27
BLOCK_SCHEMA = "ids array<long>, vectors binary, low binary, high binary, total binary"


def whole_numbers(vectors: np.ndarray, scale: int) -> np.ndarray:
    return np.clip(np.floor(vectors.astype(np.float64) * scale), -LARGEST, LARGEST).astype(np.int64)


def curve_place(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of ``cells`` (numbers of ``bits`` bits) along a Hilbert curve through all columns.

    From the coarsest bit on, each half of the space is turned so that the curve enters where it left the last;
    the bits are then Gray-decoded and interleaved.
    """
    x = cells.T.astype(np.uint64)
    for bit in range(bits - 1, 0, -1):
        finer = np.uint64((1 << bit) - 1)
        for axis in x:
            far = (axis >> np.uint64(bit)) & np.uint64(1) == 1
            swap = np.where(far, np.uint64(0), (x[0] ^ axis) & finer)
            x[0] ^= np.where(far, finer, swap)
            axis ^= swap
    np.bitwise_xor.accumulate(x, axis=0, out=x)
    turn = np.zeros(x.shape[1], np.uint64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> np.uint64(bit)) & np.uint64(1) == 1, np.uint64((1 << bit) - 1), np.uint64(0))
    x ^= turn
    place = np.zeros(x.shape[1], np.uint64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            place = place << np.uint64(1) | (axis >> np.uint64(bit)) & np.uint64(1)
    return place


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The centroids that can be nearest to a point between ``low`` and ``high``, in order.

    How much farther a point is from one centroid than from another is linear in the point, so the corners of the
    box bound it exactly. A centroid is left out if another one is nearer everywhere in the box.
    """
    step = 2 * (centroids[None] - centroids[:, None])  # [a, b]: of b over a
    greatest = np.where(step > 0, step * high, step * low).sum(axis=2)
    squares = (centroids ** 2).sum(axis=1)
    beaten = greatest + squares[:, None] - squares[None] < 0  # [a, b]: a is nearer than b everywhere
    return np.flatnonzero(~beaten.any(axis=0))


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid, the first of equals."""
    reach = max(int(np.abs(vectors).max(initial=0)), int(np.abs(centroids).max(initial=0)))
    if 4 * vectors.shape[1] * reach ** 2 < 1 << 53:  # floating-point products and sums are exact
        v, c = vectors.astype(np.float64), centroids.astype(np.float64)
        distances = (v ** 2).sum(axis=1)[:, None] - 2 * v @ c.T + (c ** 2).sum(axis=1)
    else:
        distances = np.stack([((vectors.astype(np.int64) - c) ** 2).sum(axis=1) for c in centroids], axis=1)
    best = distances.argmin(axis=1)
    return best, distances[np.arange(len(vectors)), best].astype(np.int64)


def _blocks(vectors: DataFrame, centroids: np.ndarray, size: int, scale: int) -> DataFrame:
    """Blocks (``BLOCK_SCHEMA``) of ``vectors`` (``vec_id, embedding``) in curve order."""
    axes = np.argsort(centroids.min(axis=0) - centroids.max(axis=0), kind="stable")[:CURVE_AXES]
    start, end = centroids[:, axes].min(axis=0), centroids[:, axes].max(axis=0) + 1
    margin = end - start
    cells = 1 << CURVE_BITS

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = whole_numbers(batch["embedding"].flatten().to_numpy(zero_copy_only=False).reshape(-1, size), scale)
            at = np.clip((numbers[:, axes] - start + margin) * cells // (3 * margin), 0, cells - 1)
            places = (curve_place(at, CURVE_BITS) ^ np.uint64(1 << 63)).view(np.int64)
            rows = pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * size), len(batch), [None, pa.py_buffer(numbers.astype(np.int32).tobytes())])
            yield pa.record_batch([batch["vec_id"], pa.array(places), rows.cast(pa.binary())], names=["vec_id", "place", "vector"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), BLOCK):
                part = batch.slice(k, BLOCK)
                numbers = np.frombuffer(b"".join(part["vector"].to_pylist()), np.int32).reshape(-1, size).astype(np.int64)
                boxed = [x.tobytes() for x in (numbers.astype(np.int32), numbers.min(axis=0), numbers.max(axis=0), numbers.sum(axis=0))]
                yield pa.record_batch([pa.array([part["vec_id"].to_pylist()], pa.list_(pa.int64())), *[pa.array([x], pa.binary()) for x in boxed]],
                                      names=["ids", "vectors", "low", "high", "total"])

    placed = vectors.mapInArrow(place, "vec_id long, place long, vector binary")
    # Equal vectors share a place; their ids spread them over several tasks.
    return placed.repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id").mapInArrow(build, BLOCK_SCHEMA)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Ids, vectors, lower and upper corner and sum of one block after another."""
    for batch in batches:
        for ids, vectors, low, high, total in zip(*(batch[c] for c in ("ids", "vectors", "low", "high", "total"))):
            low, high, total = (np.frombuffer(x.as_buffer(), np.int64) for x in (low, high, total))
            yield ids.values, np.frombuffer(vectors.as_buffer(), np.int32).reshape(-1, len(low)), low, high, total


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: each one's vectors' mean, rounded down, or itself if it has none."""
    k, size = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((k, size + 1), np.int64)
        for ids, vectors, low, high, total in _read(batches):
            near = candidates(low, high, centroids)
            if len(near) == 1:
                totals[near[0]] += np.append(total, len(ids))
                continue
            best = nearest(vectors, centroids[near])[0]
            for i, c in enumerate(near):
                own = vectors[best == i]
                totals[c] += np.append(own.sum(axis=0, dtype=np.int64), len(own))
        at = np.indices(totals.shape).reshape(2, -1)
        yield pa.record_batch([*map(pa.array, at), pa.array(totals.ravel())], names=["cluster", "component", "total"])

    sums = blocks.mapInArrow(add, "cluster long, component long, total long").groupBy("cluster", "component").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    totals = {(r.cluster, r.component): int(r.total) for r in sums}
    return np.array([[totals[c, i] // totals[c, size] for i in range(size)] if totals.get((c, size)) else centroids[c] for c in range(k)], np.int64)


def cluster(vectors: DataFrame, *, k: int = 8, size: int = 64, scale: int = 1024, rounds: int = 10, seed: int = 3) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of each of ``vectors`` (``vec_id, embedding``).

    Only embeddings of ``size`` finite components take part; each component becomes ``floor(scale * x)``, held within
    2^27 either way. The first centroids are the ``k`` vectors whose ids come first by a seeded hash. ``distance`` is the
    squared distance to the centroid, ``cluster_inertia`` and ``inertia`` its sum over the cluster and over all vectors.
    Ties go to the centroid with the smaller number, and a centroid without vectors stays where it is.

    Repeated rows count each, rows with a null id too (they are the last choice for a first centroid). With fewer than
    ``k`` vectors every one starts a centroid; without any the result is empty. Other columns are ignored.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    kept = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where((F.size("embedding") == size) & finite)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = [r.embedding for r in kept.orderBy(order.asc_nulls_last(), "embedding").limit(k).collect()]
    if not first:
        return kept.selectExpr("vec_id", "0 cluster", "0L distance", "0L cluster_inertia", "0L inertia", "'' centroid_sha256")
    centroids = whole_numbers(np.array(first), scale)
    blocks = written(spark, _blocks(kept, centroids, size, scale), "vector-blocks")
    for _ in range(rounds):
        centroids = _moved(blocks, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, vectors, low, high, _ in _read(batches):
            near = candidates(low, high, centroids)
            best, distances = nearest(vectors, centroids[near])
            yield pa.record_batch([ids, pa.array(near[best].astype(np.int32)), pa.array(distances)], names=["vec_id", "cluster", "distance"])

    found = written(spark, blocks.mapInArrow(assign, "vec_id long, cluster int, distance long"), "vector-clusters")
    inertia = {r.cluster: r.n for r in found.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = spark.createDataFrame([(c, n, sum(inertia.values()), digests[c]) for c, n in inertia.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
