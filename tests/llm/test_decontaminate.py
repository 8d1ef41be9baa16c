import hashlib
import random
import re

import pytest

from conftest import tables
from streetlake.llm import decontaminate

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def _words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _expected(docs, items, n=10):
    """Every window of every item looked up at every place."""
    holders = {}
    for item, text in items:
        words = _words(text)
        for k in range(max(1, len(words) - n + 1)) if words else ():
            holders.setdefault(tuple(words[k:k + n]), set()).add(item)
    sizes = {len(w) for w in holders}
    out = []
    for doc, text in docs:
        words, hit, found = _words(text), set(), set()
        for size in sizes:
            for k in range(len(words) - size + 1):
                if of := holders.get(tuple(words[k:k + size])):
                    hit.update(range(k, k + size))
                    found |= of
        ids = ",".join(sorted(str(i) for i in found if i is not None))
        out.append((doc, len(words), len(hit), len(found), hashlib.sha256(ids.encode()).hexdigest(), bool(hit)))
    return sorted(out, key=str)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_hits_match_every_window_at_every_place(spark, folder):
    docs, items = (spark.read.parquet(f"{tables(folder)}/{t}.parquet") for t in ("documents", "benchmark"))
    got = decontaminate.contamination(docs, items).collect()
    expected = _expected([tuple(r) for r in docs.select("doc_id", "text").collect()], [tuple(r) for r in items.select("item_id", "text").collect()])
    assert sorted((tuple(r)[:6] for r in got), key=str) == expected
    assert any(r.contaminated for r in got) and not all(r.contaminated for r in got)


def test_odd_texts_and_overlapping_windows(spark):
    # Made up for the test: few different words, so that windows repeat and overlap everywhere.
    rnd = random.Random(5)
    items = [(i, " ".join(rnd.choices("abc", [8, 2, 1], k=rnd.choice([1, 2, 9, 10, 11, 25])))) for i in range(12)]
    items += [(20, None), (21, "?!"), (22, "É one"), (0, "zz a zz"), (None, "null id"), (23, "a " * 30)]
    docs = [(i, "-".join(rnd.choices("abcd", [8, 2, 1, 1], k=rnd.randint(0, 80)))) for i in range(40)]
    docs += [(50, None), (51, ""), (None, "x É ONE"), (None, "é one"), (52, "null ID, zz a zz"), (52, "null ID, zz a zz"), (53, "a " * 3000)]
    got = decontaminate.contamination(spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, row int, item int"),
                                      spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, term int")).collect()
    assert sorted((tuple(r)[:6] for r in got), key=str) == _expected(docs, items)


def test_rare_words_close_together_are_reported(spark):
    items = spark.createDataFrame([(1, "one two three four five six seven eight nine ten eleven")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "ten nine x eight seven six five y four three two one"), (2, "one " + "x " * 30 + "two three"), (3, "x")],
                                 "doc_id long, text string")
    got = {r.doc_id: (r.n_near_items, r.contaminated) for r in decontaminate.contamination(docs, items).collect()}
    assert got == {1: (1, False), 2: (0, False), 3: (0, False)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert decontaminate.contamination(docs.limit(0), items).count() == 0
    assert [r.contaminated for r in decontaminate.contamination(docs, items.limit(0)).collect()] == [False]
