"""Benchmark passages in training documents, found through a positional index.

The index holds a posting for every word of every document that some benchmark item uses: document, place and
term. An exact match of ten words has all of them at the same offset from the item, the rarest ones too. So only the
posting lists of each window's rarest terms are joined; their places, less the term's place in the item, say where
the item would have to start. Starts on which those lists agree are checked on all terms.

Only DataFrame functions work on the documents.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streetlake.llm.frames import saved, sized
from streetlake.session import written

RAREST = 3  # terms of a window whose posting lists are intersected first
END = ""  # stands after a document's last word, so that every document has a posting


def words(text: Column) -> Column:
    """Runs of ASCII letters, digits and all non-ASCII characters, A-Z lower-cased."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    # Text of ASCII characters only can take the faster function.
    low = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(low, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


@dataclass(frozen=True)
class Index:
    postings: DataFrame  # row, doc_id, place, term
    items: DataFrame     # item, item_id, length, at, term: the words of each item
    rare: DataFrame      # item, length, at, term: the rarest words of each window
    ends: DataFrame      # row, doc_id, n_words: every document
    window: int


def build_index(docs: DataFrame, items: DataFrame, window: int = 10) -> Index:
    """The postings of ``docs`` (``doc_id, text``) for the terms of ``items`` (``item_id, text``), written once."""
    said = items.select(F.monotonically_increasing_id().alias("item"), "item_id", words(F.col("text")).alias("words"))
    said = saved(said.select("item", "item_id", F.size("words").alias("length"), F.posexplode("words").alias("at", "word")))
    terms = saved(said.select("word").distinct().withColumn("term", F.monotonically_increasing_id()))
    wanted = terms.union(docs.sparkSession.createDataFrame([(END, -1)], terms.schema))

    every = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.array_append(words(F.col("text")), END).alias("words"))
    found = every.select("row", "doc_id", F.posexplode("words").alias("place", "word")).join(sized(wanted), "word").drop("word")
    postings = written(docs.sparkSession, found, "postings")
    ends = postings.where("term = -1").select("row", "doc_id", F.col("place").alias("n_words"))
    postings = postings.where("term >= 0")

    counts = postings.groupBy("term").agg(F.count(F.lit(1)).alias("found"))
    said = saved(said.join(terms, "word").drop("word").join(counts, "term"))
    ranked = F.sort_array(F.collect_list(F.struct("at", "found", "term")))
    windows = F.sequence(F.lit(0), F.greatest(F.col("length") - window, F.lit(0)))
    rarest = F.transform(windows, lambda start: F.slice(F.sort_array(F.transform(
        F.filter("words", lambda w: (w["at"] >= start) & (w["at"] < start + window)),
        lambda w: F.struct(w["found"], w["at"], w["term"]))), 1, RAREST))
    rare = said.groupBy("item", "length").agg(ranked.alias("words")).select("item", "length", F.explode(F.array_distinct(F.flatten(rarest))).alias("w"))
    return Index(postings, said, saved(rare.select("item", "length", "w.at", "w.term")), ends, window)


def phrases(index: Index) -> DataFrame:
    """``row, item, item_id, first, last``: document places that repeat a window of an item, or several in a row."""
    starts = (index.postings.join(sized(index.rare), "term").groupBy("row", "item", "length", (F.col("place") - F.col("at")).alias("start"))
              .agg(F.count(F.lit(1)).alias("lists")).where(F.col("lists") >= F.least(F.lit(RAREST), F.lit(index.window), "length")))
    starts = saved(starts.select("row", "item", "start"))
    expected = starts.join(sized(index.items), "item").withColumn("place", F.col("start") + F.col("at"))
    near = index.postings.join(sized(saved(starts.select("row").distinct()), 2_000_000), "row", "left_semi")
    agreed = expected.join(near.select("row", "place", "term"), ["row", "place", "term"])
    along = Window.partitionBy("row", "item", "start").orderBy("place")
    runs = agreed.withColumn("run", F.col("place") - F.row_number().over(along)).groupBy("row", "item", "item_id", "length", "start", "run").agg(
        F.min("place").alias("first"), F.max("place").alias("last"))
    whole = F.col("last") - F.col("first") + 1 >= F.least(F.lit(index.window), "length")
    return runs.where(whole).select("row", "item", "item_id", "first", "last")


def neighbours(index: Index, *, reach: int = 20, least: int = 4) -> DataFrame:
    """``row, item, item_id``: documents where rare words of an item lie within ``reach`` words, in any order.

    ``least`` different ones are needed, or all of an item with fewer.
    """
    rare = index.rare.select("item", "term").distinct()
    rare = rare.withColumn("needed", F.least(F.lit(least), F.count(F.lit(1)).over(Window.partitionBy("item"))))
    found = index.postings.join(sized(saved(rare)), "term").select("row", "item", "place", "term", "needed")
    around = Window.partitionBy("row", "item").orderBy("place").rangeBetween(1 - reach, 0)
    close = found.withColumn("near", F.size(F.collect_set("term").over(around))).where("near >= needed")
    return close.select("row", "item").distinct().join(index.items.select("item", "item_id").distinct(), "item").select("row", "item", "item_id")


def contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, items_sha256, contaminated, n_near_items`` of each of ``docs`` (``doc_id, text``).

    A window is ``window`` words of an item (``item_id, text``) in a row, or all words of a shorter item. ``n_hit``
    counts the document's words within an occurrence of any window, ``n_items`` the items with one. ``items_sha256``
    is the digest of their ids, sorted as text and joined by commas. ``n_near_items`` counts the items whose rare
    words lie close together in any order; it tells of reworded passages and doesn't make a document contaminated.

    Null and empty texts have no words. Each row is judged by itself, also if ids repeat or are null; items that share
    an id count once, and a null item id counts but isn't part of the digest. Other columns are ignored.
    """
    index = build_index(docs, items, window)
    found = saved(phrases(index))
    hits = found.select("row", F.explode(F.sequence("first", "last")).alias("place")).distinct().groupBy("row").agg(F.count(F.lit(1)).alias("n_hit"))
    ids = F.array_join(F.sort_array(F.collect_list(F.col("item_id").cast("string"))), ",")
    of = found.select("row", "item_id").distinct().groupBy("row").agg(F.count(F.lit(1)).alias("n_items"), ids.alias("ids"))
    near = neighbours(index).select("row", "item_id").distinct().groupBy("row").agg(F.count(F.lit(1)).alias("n_near_items"))
    out = index.ends.join(hits, "row", "left").join(of, "row", "left").join(near, "row", "left")

    def number(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)

    return out.select("doc_id", number("n_words"), number("n_hit"), number("n_items"), F.sha2(F.coalesce("ids", F.lit("")), 256).alias("items_sha256"),
                      F.col("n_hit").isNotNull().alias("contaminated"), number("n_near_items"))
