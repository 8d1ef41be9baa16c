import random
import re
from collections import defaultdict

import pytest

from conftest import tables
from streetlake.llm import neardup

WORD = re.compile("[^\x20\x09-\x0d]+")


def _groups(texts, n, percent):
    """Components over every pair of texts that share a shingle."""
    sets, holders = {}, defaultdict(list)
    for i, t in texts.items():
        words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
        sets[i] = {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()
        for s in sets[i]:
            holders[s].append(i)
    root = {i: i for i in texts}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, s in sets.items():
        for j in {j for x in s for j in holders[x] if j < i}:
            both = len(s & sets[j])
            if 100 * both >= percent * (len(s) + len(sets[j]) - both):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return {i: (len(sets[i]), top(i)) for i in texts}


@pytest.mark.parametrize("folder,n,percent", [("odd", 3, 85), ("sf0.01", 5, 80)])
def test_groups_match_all_pairs(spark, folder, n, percent):
    docs = spark.read.parquet(tables(folder) + "/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    got = neardup.near_duplicates(docs, n_words=n, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _groups(texts, n, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_large_clusters_meet_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK", 7)
    rnd = random.Random(2)
    base = [f"w{i}" for i in range(120)]
    # Made up for the test: a chain of edits, a dense group of edits, exact copies and odd rows.
    texts, chain = {}, list(base)
    for i in range(60):
        chain[i * 2] = f"c{i}"
        texts[i] = " ".join(chain)
        edited = ["x" + w for w in base]
        for _ in range(rnd.randint(0, 6)):
            edited[rnd.randrange(120)] = f"e{rnd.random()}"
        texts[100 + i] = " ".join(edited)
    texts |= {200: None, 201: " \n", 202: "one", 203: "ONE", 204: "one two", 205: "É a b", 206: "é a b"}
    rows = [(i, t, "clash") for i, t in texts.items()]
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, component string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in neardup.near_duplicates(docs, n_words=3, percent=85).collect()}
    want = _groups(texts, 3, 85)
    assert got == want and len({c for _, c in want.values()}) < 60
    kept = neardup.keep_one_each(docs.dropDuplicates(["doc_id"]), n_words=3, percent=85)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(i for i, (_, c) in want.items() if i == c)


def test_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (5, "a b c")], "doc_id long, text string")
    assert all(r.kept for r in neardup.near_duplicates(docs).collect())
    assert neardup.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    # Made up for the test: repeated rows, copies without an id, and an id with both a copy and a text of its own.
    rows = [(1, "a b c d"), (1, "a b c d"), (None, "e f g h"), (None, "e f g h"), (3, "i j k l"), (5, "i j k l"), (5, "only here"), (None, "i j k l")]
    kept = neardup.keep_one_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=lambda r: r[1]) == [(1, "a b c d"), (None, "e f g h"), (3, "i j k l"), (5, "only here")]
