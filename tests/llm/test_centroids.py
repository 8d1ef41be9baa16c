import hashlib
import itertools
import math

import numpy as np
import pytest

from conftest import tables
from streetlake.llm import centroids


def _cluster(rows, k=8, rounds=10):
    """Plain Python numbers, every vector against every centroid."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:k]
    means = [v for _, v in first]

    def assigned():
        out = []
        for _, v in kept:
            out.append(min((sum((a - b) ** 2 for a, b in zip(v, m)), c) for c, m in enumerate(means)))
        return out

    for _ in range(rounds):
        members = [[] for _ in means]
        for (_, v), (_, c) in zip(kept, assigned()):
            members[c].append(v)
        means = [[sum(x) // len(m) for x in zip(*m)] if m else old for m, old in zip(members, means)]
    found = assigned()
    sums = [sum(d for d, c in found if c == j) for j in range(len(means))]
    return sorted((i, c, d, sums[c], sum(sums), hashlib.sha256(",".join(map(str, means[c])).encode()).hexdigest())
                  for (i, _), (d, c) in zip(kept, found))


@pytest.mark.parametrize("folder,block", [("odd", 16), ("sf0.01", 64)])
def test_clusters_match_exhaustive_comparison(spark, monkeypatch, folder, block):
    monkeypatch.setattr(centroids, "BLOCK", block)
    vectors = spark.read.parquet(tables(folder) + "/embeddings.parquet")
    got = centroids.cluster(vectors).collect()
    assert sorted(map(tuple, got)) == _cluster([(r.vec_id, r.embedding) for r in vectors.collect()])


def test_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(centroids, "BLOCK", 4)
    # Made up for the test: groups far apart, ties, repeated vectors, large values and vectors that don't take part.
    rows = [(i, [float((i % 5) * 40 + (i * j) % 3) for j in range(64)]) for i in range(60)]
    rows += [(100 + i, [1.0] * 64) for i in range(30)] + [(200, [9e4] * 64), (201, [-9e4] * 64)]
    rows += [(300, None), (301, []), (302, [1.0] * 63), (303, [None] + [1.0] * 63), (304, [float("nan")] * 64), (305, [float("inf")] * 64)]
    schema = "vec_id long, embedding array<double>, cluster string"
    got = centroids.cluster(spark.createDataFrame([(*r, "clash") for r in rows], schema)).collect()
    assert sorted(map(tuple, got)) == _cluster(rows)
    few = centroids.cluster(spark.createDataFrame([(*r, "clash") for r in rows[:3]], schema)).collect()
    assert sorted(map(tuple, few)) == _cluster(rows[:3])
    assert centroids.cluster(spark.createDataFrame([], schema)).count() == 0


def test_the_curve_visits_neighbours():
    for axes, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
        places = centroids.curve_place(cells, bits)
        assert sorted(places) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


def test_boxes_leave_out_only_centroids_that_cannot_win():
    rng = np.random.default_rng(1)
    left_out = 0
    for _ in range(200):
        means, low = rng.integers(-50, 50, (6, 3)), rng.integers(-50, 50, 3)
        high = low + rng.integers(0, 30, 3)
        near = centroids.candidates(low, high, means)
        points = rng.integers(low, high + 1, (300, 3))
        assert set(centroids.nearest(points, means)[0]) <= set(near)
        left_out += 6 - len(near)
    assert left_out > 300
