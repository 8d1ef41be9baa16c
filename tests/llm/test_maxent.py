import re
from collections import Counter
from math import log10
from zlib import crc32

import numpy as np
import pytest

from conftest import tables
from streetlake.llm import maxent, queries

WORD = re.compile("[^\x20\x09-\x0d]+")


def _tokens(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")) + [None]


@pytest.mark.parametrize("frequent", [maxent.FREQUENT, 300])
def test_counts_are_exact_and_the_model_beats_them(spark, monkeypatch, frequent):
    monkeypatch.setattr(maxent, "FREQUENT", frequent)
    folder = tables("odd")
    texts = {r.doc_id: _tokens(r.text) for r in spark.read.parquet(folder + "/documents.parquet").select("doc_id", "text").collect()}
    held = {i: crc32(str(i).encode()) % 5 == 1 for i in texts}
    count = Counter(w for i, t in texts.items() if not held[i] for w in t)
    n, v = sum(count.values()), len(count)
    got = queries.language_model_scores(spark, folder).collect()
    assert len(got) == len(texts)
    for r in got:
        t = texts[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(t), sum(count[w] > 0 for w in t), n)
        assert r.base_score == pytest.approx(sum(log10((count[w] + 0.5) / (n + 0.5 * (v + 1))) for w in t), rel=1e-9)
    unseen = [r for r in got if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_probabilities_add_up_to_one():
    rnd = np.random.RandomState(1)
    weights = maxent.Weights()
    weights.classes += rnd.randn(*weights.classes.shape).astype(np.float32)
    weights.members += rnd.randn(*weights.members.shape).astype(np.float32)
    every = np.arange(maxent.START)
    sequences = np.stack([np.full_like(every, 7), np.full_like(every, 4000), every], axis=1)
    p = weights.log10(sequences.ravel(), np.tile([0, 1, 2], len(every))).reshape(-1, 3)
    assert (10 ** p[:, 2]).sum() == pytest.approx(1, abs=1e-4)


def test_scores_hold_with_very_large_weights():
    rnd = np.random.RandomState(2)
    weights = maxent.Weights()
    weights.classes += 40 * rnd.randn(*weights.classes.shape).astype(np.float32)
    every = np.arange(maxent.START)
    p = weights.log10(np.stack([np.full_like(every, 7), every], axis=1).ravel(), np.tile([0, 1], len(every))).reshape(-1, 2)
    assert (10 ** p[:, 1]).sum() == pytest.approx(1, abs=1e-3)


def test_words_are_found_at_their_place():
    rnd = np.random.RandomState(3)
    least, most = np.iinfo(np.int64).min, np.iinfo(np.int64).max
    for n in (0, 1, 2, 1000):
        ids = np.unique(np.array([*rnd.randint(least, most, n), *[least, most][:n], *range(min(n, 50))], np.int64))
        words = maxent.Vocabulary(ids, np.ones(len(ids), np.int64), np.arange(len(ids)), np.ones(maxent.ENDINGS), n, n)
        asked = np.r_[ids, rnd.randint(least, most, 1000), least, most, -1]
        place = {w: k for k, w in enumerate(ids.tolist())}
        assert words.look_up(asked)[0].tolist() == [place.get(w, -1) for w in asked.tolist()]


def test_word_pairs_of_few_texts_reach_the_score(spark):
    # Made up for the test: each of 400 pairs is in 3 of 30,000 texts.
    texts = [f"u{i} v{i}" for i in range(400)] * 3 + [f"some other text {i % 100}" for i in range(28_800)]
    training = spark.createDataFrame([(t,) for t in texts], "text string")
    docs = spark.createDataFrame([(i, f"u{i} v{i}") for i in range(400)] + [(1000 + i, f"u{i} v{(i + 7) % 400}") for i in range(400)], "doc_id long, text string")
    score = {r.doc_id: r.score for r in maxent.learn_and_score(docs, training).collect()}
    assert np.mean([score[i] > score[1000 + i] + 0.3 for i in range(400)]) > 0.95


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0), (1, None, 0), (None, "a b", 0), (2, "x " * 70_000, 0)], "doc_id long, text string, score int")
    got = sorted(((r.doc_id, r.n_tokens) for r in maxent.learn_and_score(docs, docs).collect()), key=str)
    assert got == [(1, 1), (1, 1), (2, 70_001), (None, 3)]
    assert maxent.learn_and_score(docs.limit(0), docs.limit(0)).count() == 0
    assert maxent.learn_and_score(docs, docs.limit(0)).where("n_known = 0 and score < 0").count() == 4
