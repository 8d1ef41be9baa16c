"""How the wording of each source differs from its language, and from the language's other sources.

Tasks count terms and write them once. All counting across tasks then shuffles 64-bit digests of the terms only. Terms themselves are read back for the vocabulary that is kept: the least and the greatest
text of a digest tell whether different terms share it, in which case they are counted apart by their text. Texts
are joined to results only for the few terms that are reported.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streetlake.llm.frames import saved, sized
from streetlake.session import written

# A-Z lower-cased, other ASCII than letters to a space; bytes of all other characters stay.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
HELD = 500_000  # terms that a task counts before it passes them on
SMOOTHING = 5
SCALE = 1_000_000_000


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang, source, term, count, docs``: occurrences and documents by task, so several rows a term."""
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.binary()), ("count", pa.int64()), ("docs", pa.int64())])

    def rows(groups: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (counts, docs) in groups.items():
            # Both counters met their terms in the same order.
            yield pa.record_batch([pa.repeat(lang, len(counts)), pa.repeat(source, len(counts)), pa.array(list(counts), pa.binary()),
                                   pa.array(counts.values(), pa.int64()), pa.array(docs.values(), pa.int64())], schema=schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, held = defaultdict(lambda: (Counter(), Counter())), 0
        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"].cast(pa.binary())):
                counts, docs = groups[lang.as_py(), source.as_py()]
                terms, before = text.as_py().translate(TERM_BYTES).split(), len(counts)
                counts.update(terms)
                docs.update(dict.fromkeys(terms).keys())
                held += len(counts) - before
                if held > HELD:
                    yield from rows(groups)
                    groups.clear()
                    held = 0
        yield from rows(groups)

    return docs.mapInArrow(count, "lang string, source string, term binary, count long, docs long")


def _share(count: str, total: str, terms: str) -> Column:
    """A term's smoothed share of all occurrences, in billionths, computed in whole numbers of 38 digits."""
    return 1 + F.expr(f"cast({SCALE} as decimal(10,0)) * ({count} + {SMOOTHING}) div ({total} + {SMOOTHING} * {terms})")


def _vocabulary(found: DataFrame, least_docs: int) -> tuple[DataFrame, DataFrame]:
    """Counts of every source's common terms, and ``lang, digest, text`` of the digests that only one term has.

    A term is ``lang, digest, apart``; ``apart`` is its text if another term has the same digest, else empty.
    """
    key = ["lang", "digest"]
    common = found.groupBy(*key).agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs)
    found = found.join(sized(saved(common.select(*key))), key)
    texts = saved(found.groupBy(*key).agg(F.min("term").alias("text"), F.max("term").alias("greatest")))
    shared = sized(saved(texts.where("text != greatest").select(*key, F.lit(True).alias("shared"))))
    apart = F.when(F.col("shared"), F.col("term")).otherwise(F.lit(b""))
    counts = found.join(shared, key, "left").groupBy("lang", "source", "digest", apart.alias("apart")).agg(
        F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "digest", "apart")
    counts = (counts.withColumn("lang_docs", F.sum("docs").over(term)).withColumn("lang_count", F.sum("count").over(term))
              .where(F.col("lang_docs") >= least_docs).drop("docs", "lang_docs"))
    return saved(counts), texts.select(*key, "text")


def _source_distances(sources: DataFrame, shares: DataFrame) -> DataFrame:
    """``lang, a, b, value``: the sum of share differences over the vocabulary, for sources ``a < b`` of a language.

    Every term is first taken as absent from both sources, which is a product. Terms that one of them has are
    corrected by how many have which share, and terms that both have are joined.
    """
    a, b = (sources.select("lang", F.col("source").alias(s), F.col("absent").alias(f"{s}_absent"), "terms") for s in "ab")
    absent = a.join(b.drop("terms"), "lang").where("a < b").select("lang", "a", "b", F.expr("terms * abs(a_absent - b_absent)").alias("value"))

    levels = shares.groupBy("lang", F.col("source").alias("a"), F.col("absent").alias("a_absent"), "share").agg(F.count(F.lit(1)).alias("n"))
    one = levels.join(sized(b), "lang").where("a != b").select(
        "lang", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"),
        F.expr("n * (abs(share - b_absent) - abs(a_absent - b_absent))").alias("value"))

    a, b = (shares.select("lang", "digest", "apart", F.col("source").alias(s), F.col("absent").alias(f"{s}_absent"), F.col("share").alias(f"{s}_share"))
            for s in "ab")
    both = a.join(b, ["lang", "digest", "apart"]).where("a < b").select("lang", "a", "b", F.expr(
        "abs(a_share - b_share) - abs(a_share - b_absent) - abs(b_share - a_absent) + abs(a_absent - b_absent)").alias("value"))
    parts = [p.groupBy("lang", "a", "b").agg(F.sum("value").alias("value")) for p in (absent, one, both)]
    return parts[0].union(parts[1]).union(parts[2]).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def audit(docs: DataFrame, *, least_docs: int = 30, top: int = 50, digest_bits: int = 64) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets every source of ``docs`` (``lang, source, text``) apart.

    A language's vocabulary are the terms in at least ``least_docs`` of its documents. In part ``pair`` the items are
    the language's other sources, with the sum of the differences between both sources' term shares. In part ``term``
    they are the source's ``top`` terms by how far their share lies above the language's. Shares are smoothed and
    given in billionths. Equal values rank by item.

    Nulls count as empty text. A source without terms, or a language without common terms, still has its pairs.
    Repeated rows count each; an empty table gives no rows; other columns are ignored. ``digest_bits`` shortens digests.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    found = written(docs.sparkSession, count_terms(docs), "term-counts")
    found = found.withColumn("digest", F.shiftright(F.xxhash64("term"), 64 - digest_bits))
    counts, texts = _vocabulary(found, least_docs)

    langs = (counts.groupBy("lang", "digest", "apart").agg(F.sum("count").alias("count")).groupBy("lang")
             .agg(F.sum("count").alias("lang_total"), F.count(F.lit(1)).alias("terms")))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    sources = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    sources = saved(sources.withColumn("absent", F.when(F.col("terms") > 0, _share("0", "total", "terms")).otherwise(0)))
    shares = counts.join(sources, ["lang", "source"]).select(
        "lang", "source", "digest", "apart", "absent", _share("count", "total", "terms").alias("share"),
        _share("lang_count", "lang_total", "terms").alias("lang_share"))

    distances = _source_distances(sources, shares)
    pairs = distances.selectExpr("lang", "a source", "b item", "value").union(distances.selectExpr("lang", "b", "a", "value"))
    highest = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.withColumn("rank", F.row_number().over(ranked))

    # Texts settle the order of equal values, so all terms that tie for the last rank are joined.
    ahead = shares.where("share > lang_share").withColumn("value", F.expr("share - lang_share"))
    ahead = ahead.withColumn("rank", F.rank().over(highest)).where(F.col("rank") <= top).drop("rank")
    text = F.when(F.col("apart") != F.lit(b""), F.col("apart")).otherwise(F.col("text"))
    terms = (ahead.join(texts, ["lang", "digest"]).select("lang", "source", text.cast("string").alias("item"), "value")
             .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top))
    return (pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", "rank")
            .union(terms.select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank")))
