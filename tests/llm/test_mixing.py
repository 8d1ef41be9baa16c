from collections import Counter
from math import exp

import pytest

from streetlake.llm import mixing

SCHEMA = "doc_id long, text string, source string, mix_copy string"


def test_sources_reach_their_weights(spark):
    rows = [(i, "word " * 20, "big" if i % 10 else None, "clash") for i in range(20_000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    weights = spark.createDataFrame([("big", 1.0), (None, 3.0), ("absent", 0.0)], "source string, weight double")
    mixed = mixing.mix(docs, weights)
    assert mixed.columns == ["doc_id", "text", "source", "mix_copy", "mix_order"]
    found = mixed.select("doc_id", "source", "mix_copy").collect()
    by_source = Counter(r.source for r in found)
    assert by_source[None] == pytest.approx(15_000, rel=0.03) and by_source["big"] == pytest.approx(5_000, rel=0.05)
    copies = Counter(r.doc_id for r in found)
    assert all(r.mix_copy < copies[r.doc_id] for r in found)
    # The repetition counts of the small source follow the Poisson distribution with mean 7.5.
    counts, p = Counter(copies[i] for i in range(0, 20_000, 10)), exp(-7.5)
    for k in range(13):
        assert abs(counts[k] - 2_000 * p) < 5 * (2_000 * p) ** 0.5 + 2
        p *= 7.5 / (k + 1)


def test_same_seed_same_mixture_in_random_order(spark):
    docs = spark.createDataFrame([(i, "x" * (i % 50), f"s{i % 3}", "") for i in range(3000)] + [(None, None, None, "")], SCHEMA)
    ids = lambda seed: [r.doc_id for r in mixing.mix(docs, seed=seed).collect()]
    first = ids(1)
    assert Counter(first) == Counter(ids(1)) != Counter(ids(2))
    assert sum(a < b for a, b in zip(first, first[1:]) if a and b) < 0.6 * len(first)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_rows_without_an_id_and_repeated_rows_are_drawn_one_by_one(spark):
    for text in (lambda i: f"text {i:05}", lambda i: "same text"):
        docs = spark.createDataFrame([(None, text(i), "a" if i % 2 else "b", "") for i in range(8_000)], SCHEMA)
        weights = spark.createDataFrame([("a", 1.0), ("b", 3.0)], "source string, weight double")
        found = mixing.mix(docs, weights).select("source", "mix_order").collect()
        by_source = Counter(r.source for r in found)
        assert by_source["a"] == pytest.approx(2_000, rel=0.1) and by_source["b"] == pytest.approx(6_000, rel=0.1)
        assert len({r.mix_order for r in found}) == len(found)


def test_columns_of_any_name_come_back(spark):
    names = ["mix_key", "mix_place", "mix_source", "mix_limits", "mix_repeated", "mix_copies", "given", "size", "weight", "rate"]
    docs = spark.createDataFrame([(i, f"text {i}", "a") for i in range(50)], "doc_id long, text string, source string").selectExpr(
        "*", *[f"doc_id + {k} AS {n}" for k, n in enumerate(names)])
    mixed = mixing.mix(docs)
    assert mixed.columns == [*docs.columns, "mix_copy", "mix_order"]
    assert all(r[n] == r.doc_id + k for r in mixed.collect() for k, n in enumerate(names))
