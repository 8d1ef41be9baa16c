import random
from hashlib import sha256

import numpy as np

from conftest import tables
from streetlake.llm import fingerprint, queries


def test_every_document_meets_its_next(spark):
    for folder in ("odd", "sf0.01"):
        rows = spark.read.parquet(tables(folder) + "/documents.parquet").select("doc_id", "text").collect()
        texts = [(r.doc_id, r.text or "") for r in sorted(rows, key=lambda r: -r.doc_id)]
        got = {r.doc_id: r for r in fingerprint.compare_with_next(
            spark.read.parquet(tables(folder) + "/documents.parquet"), queries._tail_replaced, rows_per_task=70).collect()}
        assert len(got) == len(texts)
        for (doc_id, text), (next_id, following) in zip(texts, texts[1:] + texts[:1]):
            r, n = got[doc_id], len(text) // 3
            assert r.n_chars == len(text) and r.edited == sha256((text[:len(text) - n] + following[:n]).encode()).hexdigest()
            assert r.near_next == np.mean([r.fingerprint[i:i + 8] == got[next_id].fingerprint[i:i + 8] for i in range(0, 256, 8)])
        assert np.mean([r.near_edited for r in got.values()]) > 0.2 > 0.05 > np.mean([r.near_next for r in got.values()])


def test_order_matters_and_edits_count_little():
    rnd = random.Random(5)
    words = ["".join(rnd.choice("abcdefghij") for _ in range(8)) for _ in range(400)]
    text = fingerprint.fingerprint(" ".join(words))
    edited = fingerprint.fingerprint(" ".join(words[:200] + ["new"] + words[200:]))
    shuffled = fingerprint.fingerprint(" ".join(words[200:] + words[:200]))
    assert fingerprint.likeness(text, text) == 1 and fingerprint.likeness(text, edited) > 0.85
    assert fingerprint.likeness(text, shuffled) < 0.75
    assert not fingerprint.fingerprint("").any() and fingerprint.fingerprint("a").all()


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "n", 1), (1, None, 1), (1, "x" * 100_000, 1), (1, None, 1)], "doc_id long, text string, near_next int")
    got = fingerprint.compare_with_next(docs, queries._tail_replaced, rows_per_task=1).collect()
    assert sorted(r.n_chars for r in got) == [0, 0, 1, 100_000]
    assert fingerprint.compare_with_next(docs.limit(0), queries._tail_replaced).count() == 0
    assert fingerprint.compare_with_next(docs.limit(1), queries._tail_replaced).collect()[0].near_next == 1
    assert fingerprint.fingerprints(docs).count() == 4
