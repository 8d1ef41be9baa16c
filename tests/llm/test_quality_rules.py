import random
import re
from collections import Counter

from pyspark.sql import functions as F

from conftest import tables
from streetlake.llm import quality

WORD = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def _statistics(text):
    text = text or ""
    words = WORD.findall(text)
    windows = list(zip(words, words[1:], words[2:]))
    count, covered, seen, repeated_lines = Counter(windows), set(), set(), 0
    for i, w in enumerate(windows):
        if count[w] > 1:
            covered |= {i, i + 1, i + 2}
    for line in text.split("\n"):
        if WORD.search(line):
            repeated_lines += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), sum(c in quality.SYMBOLS for c in text), repeated_lines, len(covered))


def _got(df):
    return {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in df.collect()}


def test_statistics_match_plain_python(spark):
    docs = spark.read.parquet(tables("odd") + "/documents.parquet")
    want = {r.doc_id: _statistics(r.text) for r in docs.select("doc_id", "text").collect()}
    assert _got(quality.text_statistics(docs)) == want


def test_odd_texts(spark):
    # Made up for the test: null, empty, blank, overlapping repeats, every kind of white space.
    texts = [None, "", " \n\t ", "a", "a a a a", "a b c a b c a", "x\x0by\x0cz\r\nx y z", "é\u00a0b é\u00a0b", "w " * 30_000]
    rows = [(i, t, None, None, "clash") for i, t in enumerate(texts)]
    got = _got(quality.judge(spark.createDataFrame(rows, SCHEMA)))
    assert got == {i: _statistics(t) for i, t in enumerate(texts)}


def test_outliers_go_and_ordinary_texts_stay(spark):
    rnd = random.Random(3)
    word = lambda: "".join(rnd.choice("abcdefghijkl") for _ in range(rnd.randint(2, 9)))
    rows = []
    for i in range(400):
        symbols = "###" if i % 10 == 0 else ""
        rows.append((i, " ".join(word() + symbols for _ in range(rnd.randint(60, 300))), "en", "a" if i % 3 else None, ""))
    rows.append((400, "too short", "en", "a", ""))
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = {r.doc_id for r in quality.judge(docs).where("kept").collect()}
    assert kept == {i for i in range(400) if i % 10}
    left = quality.keep_good(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == kept


def test_rows_that_share_an_id_are_kept_one_by_one(spark):
    rnd = random.Random(4)
    # Made up for the test: clean and junk texts without an id, and with the same id.
    clean = [" ".join("".join(rnd.choice("abcdefghijkl") for _ in range(5)) for _ in range(100)) for _ in range(40)]
    rows = [(None if i % 2 else 7, t, "en", None, "") for i, t in enumerate([*clean, "junk", "more junk"])]
    assert sorted(r.text for r in quality.keep_good(spark.createDataFrame(rows, SCHEMA)).collect()) == sorted(clean)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert quality.judge(docs).count() == 0 and quality.keep_good(docs).count() == 0
    assert quality.judge(docs.withColumn("p", F.lit(1))).columns[0] == "doc_id"
