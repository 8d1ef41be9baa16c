"""Quality rules: fixed limits plus robust multivariate outliers per language and source.

Each text becomes a short vector of transformed statistics. For every (language, source) group the
minimum-covariance-determinant estimate is approached by concentration steps: starting from medians,
keep the share of documents nearest to the centre, re-estimate centre and covariance from them, and
repeat. Documents far from their group's centre by Mahalanobis distance are rejected.

Groups are only ever summed (moments and quantile sketches combine before the shuffle), so one source
holding most rows costs no more than many small ones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streetlake.llm.frames import saved, sized

SYMBOLS = "#*$%&|<>"
BREAKS = r"[\x20\x09-\x0D]+"
GROUP = ["lang", "source"]
FEATURES = ["f_word_length", "f_symbols", "f_repeats", "f_lines"]
# Ordinary variation of each feature, added to every covariance: it keeps the estimate regular where
# most texts of a group have exactly the same value, such as no symbols at all.
LEAST_SPREAD = [0.08, 0.25, 0.8, 0.8]
# Weight of a language's pooled estimate in each of its groups, in documents.
POOLED_WEIGHT = 50


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and the statistics of each text; a null text has no words.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines with a
    word that equal an earlier line) and ``n_repeat_words`` (words covered by three-word windows that
    the text holds at least twice).
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    d = docs.select(
        "doc_id", "lang", "source",
        F.array_remove(F.split(text, BREAKS), "").alias("words"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        lines.alias("lines"))
    d = d.select(
        "doc_id", "lang", "source", "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("""transform(sequence(0, if(size(words) < 3, NULL, size(words) - 3)),
                            i -> xxhash64(words[i], words[i + 1], words[i + 2]))""").alias("windows"),
        F.expr("CAST(ceil(log2(size(words) + 1)) AS int)").alias("bits"))
    # Where a text repeats a window, each window becomes one number, its hash above and its position in the
    # lowest bits: sorted, equal windows are neighbours.
    d = d.withColumn("windows", F.expr("""
        CASE WHEN size(array_distinct(windows)) < size(windows)
             THEN sort_array(transform(windows, (w, i) -> shiftleft(w, bits) | i)) END"""))
    d = d.withColumn("repeated", F.expr("""
        transform(filter(windows, (x, i) -> shiftright(x, bits) = shiftright(get(windows, i + 1), bits)
                                         OR (i > 0 AND shiftright(x, bits) = shiftright(windows[i - 1], bits))),
                  x -> x & (shiftleft(1L, bits) - 1))"""))
    covered = F.size(F.array_distinct(F.flatten(
        F.transform("repeated", lambda p: F.array(p, p + 1, p + 2)))))  # overlapping windows count a word once
    return d.select(
        "doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.when(F.col("repeated").isNull(), 0).otherwise(covered).cast("long").alias("n_repeat_words"))


def _features() -> list[Column]:
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return [F.log(chars / words), F.log1p(100 * F.col("n_symbols") / chars),
            F.log1p(100 * F.col("n_repeat_words") / words), F.log1p(100 * F.col("n_dup_lines") / words)]


def _center(params: str = "p") -> list[Column]:
    return [F.col(f"{params}.m{i}") for i in range(len(FEATURES))]


def _distance(params: str = "p") -> Column:
    """Squared Mahalanobis distance: forward substitution through the Cholesky factor, then a sum."""
    z: list[Column] = []
    for i, (name, centre) in enumerate(zip(FEATURES, _center(params))):
        rest = F.col(name) - centre
        for j in range(i):
            rest = rest - F.col(f"{params}.l{i}{j}") * z[j]
        z.append(rest / F.col(f"{params}.l{i}{i}"))
    return sum((x * x for x in z[1:]), z[0] * z[0])


def _consistency(share: float) -> float:
    """Factor by which the covariance of the nearest ``share`` of normal vectors (of 4) is too small."""
    def below(x: float, terms: int) -> float:  # chi-squared distribution with 2 * terms degrees of freedom
        return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(terms))

    low, high = 0.0, 100.0
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if below(mid, 2) < share else (low, mid)
    return share / below(low, 3)


def _estimates(kept: DataFrame, share: float) -> DataFrame:
    """Centre and Cholesky factor of the covariance of each group's kept rows, as one struct ``p``."""
    n = len(FEATURES)
    pairs = [(i, j) for i in range(n) for j in range(i + 1)]
    sums = kept.groupBy(GROUP).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(f).alias(f"s{i}") for i, f in enumerate(FEATURES)],
        *[F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])).alias(f"q{i}{j}") for i, j in pairs])
    language = Window.partitionBy("lang")
    names = [c for c in sums.columns if c not in GROUP]
    pooled = sums.select(*GROUP, *[
        (F.col(c) + POOLED_WEIGHT * F.sum(c).over(language) / F.sum("n").over(language)).alias(c) for c in names])
    d = pooled.select(*GROUP, "n", *[(F.col(f"s{i}") / F.col("n")).alias(f"m{i}") for i in range(n)],
                      *[F.col(f"q{i}{j}") for i, j in pairs])
    factor = _consistency(share)
    for i, j in pairs:
        cov = factor * (F.col(f"q{i}{j}") / F.col("n") - F.col(f"m{i}") * F.col(f"m{j}"))
        if i == j:
            cov = F.greatest(cov, F.lit(0.0)) + LEAST_SPREAD[i] ** 2
        for k in range(j):
            cov = cov - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        low = F.sqrt(F.greatest(cov, F.lit(LEAST_SPREAD[i] ** 2 / 4))) if i == j else cov / F.col(f"l{j}{j}")
        d = d.withColumn(f"l{i}{j}", low)
    return d.select(*GROUP, F.struct(*[f"m{i}" for i in range(n)], *[f"l{i}{j}" for i, j in pairs]).alias("p"))


def _with_estimates(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Rows with their group's estimate; a null language or source is a group like any other."""
    e = estimates.select(*[F.col(c).alias(f"e_{c}") for c in GROUP], "p")
    on = [F.col(c).eqNullSafe(F.col(f"e_{c}")) for c in GROUP]
    return rows.join(sized(e), on, "left").drop(*[f"e_{c}" for c in GROUP])


def judge(docs: DataFrame, *, min_words: int = 50, max_repeat_pct: int = 50, share: float = 0.75,
          steps: int = 2, cutoff: float = 36.0) -> DataFrame:
    """One row per document: its statistics, ``base_failed``, ``distance`` and ``kept``.

    ``docs`` needs ``doc_id, text, lang, source``; other columns are ignored. A text fails the fixed
    limits with fewer than ``min_words`` words or more than ``max_repeat_pct`` percent of its words in
    repeated three-word windows. The others are compared with the robust estimate of their language and
    source, found in ``steps`` concentration steps over the nearest ``share``, and rejected beyond the
    squared distance ``cutoff``. Null and empty texts fail the fixed limits; repeated rows are judged
    alike; an empty table gives no rows.
    """
    stats = text_statistics(docs)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_pct * F.col("n_words"))
    stats = saved(stats.withColumn("base_failed", failed))
    rows = stats.select("*", *[c.alias(n) for c, n in zip(_features(), FEATURES)])
    fit = rows.where(~F.col("base_failed")).select(*GROUP, *FEATURES)

    # Start: medians, with the ordinary variation as scale.
    medians = fit.groupBy(GROUP).agg(F.struct(*[
        F.percentile_approx(f, F.lit(0.5), F.lit(1000)).alias(f"m{i}") for i, f in enumerate(FEATURES)]).alias("p"))
    near = sum(((F.col(f) - m) / s) ** 2 for f, m, s in zip(FEATURES, _center(), LEAST_SPREAD))
    estimates = saved(medians)
    for _ in range(steps + 1):
        measured = _with_estimates(fit, estimates).withColumn("d", near)
        limits = saved(measured.groupBy(GROUP).agg(
            F.struct(F.percentile_approx("d", F.lit(share), F.lit(1000)).alias("limit"), F.first("p").alias("p")).alias("p")))
        kept = _with_estimates(fit, limits).withColumn("limit", F.col("p.limit")).withColumn("p", F.col("p.p"))
        estimates = saved(_estimates(kept.where(near <= F.col("limit")), share))
        near = _distance()
    judged = _with_estimates(rows, estimates).withColumn("distance", _distance())
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cutoff)).alias("kept"), "distance")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text ``judge`` keeps.

    A verdict follows from text, language and source alone, so rows are matched by these and not by id.
    """
    judged_by = F.xxhash64("text", F.isnull("lang"), "lang", F.isnull("source"), "source")
    rejected = judge(docs.select(judged_by.alias("doc_id"), "text", *GROUP)).where(~F.col("kept"))
    rejected = saved(rejected.select(F.col("doc_id").alias("rejected_key")).distinct())
    return docs.join(sized(rejected), judged_by == F.col("rejected_key"), "left_anti")
