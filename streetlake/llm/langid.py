"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Documents are read as hashed character n-grams. Inverse document frequencies come from every labelled
text; the regression is fitted on a bounded sample with equally many texts of each language, by
follow-the-regularised-leader with elastic-net penalties, which leaves most weights at zero. A part of
the sample is set aside to find the temperature that makes the scores honest probabilities.

The regression always names a learned language. Whether a text is in any of them at all is told by how usual
its n-grams are there: in which share of the fitted texts of some language they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetlake.llm.frames import saved, sized

BUCKETS = 1 << 15
ORDERS = 3
SCALE = 20.0  # brings the average weight of a text's n-grams near 1
UNKNOWN = "und"
FAMILIAR = 0.8  # of the usual value of learned languages: below it, a text is in none of them


def ngrams(text: str) -> np.ndarray:
    """Buckets of all character n-grams of the whole text, of 1 to ``ORDERS`` characters."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    found, h = [], np.zeros(len(codes), np.uint32)
    for n in range(min(ORDERS, len(codes))):
        h = (h[: len(codes) - n] + codes[n:] + np.uint32(n)) * np.uint32(0x9E3779B1)
        h ^= h >> np.uint32(15)
        found.append(h % np.uint32(BUCKETS))
    return np.concatenate(found) if found else h


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray  # buckets x languages, inverse document frequencies included
    bias: np.ndarray
    temperature: float = 1.0
    usual: np.ndarray | None = None  # share of a language's texts with each bucket, the greatest of all languages
    usual_text: float = 0.0  # mean of these over the n-grams of an ordinary text

    def logits(self, found: np.ndarray) -> np.ndarray:
        return self.bias + self.weights[found].sum(axis=0) * (SCALE / max(1, len(found)))

    def predict(self, text: str | None) -> tuple[str, float, float]:
        """Language, its probability, and how familiar the text is beside an ordinary one."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, 0.0
        found = ngrams(text)
        p = _softmax(self.logits(found) / self.temperature)
        familiar = float(self.usual[found].mean()) / self.usual_text if self.usual_text else 1.0
        return self.languages[int(p.argmax())], float(p.max()), familiar


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(texts: list[str], labels: list[int], languages: list[str], idf: np.ndarray, *, epochs: int = 3,
        alpha: float = 0.2, l1: float = 0.02, l2: float = 0.01, held_back: int = 5) -> Model:
    """Follow the regularised leader over the texts; every ``held_back``-th sets the temperature instead."""
    vectors = []
    for text in texts:
        buckets, counts = np.unique(ngrams(text), return_counts=True)
        vectors.append((buckets, (SCALE / max(1, counts.sum()) * counts * idf[buckets])[:, None]))
    # z and n hold, for each weight, what the leader needs: adjusted gradient sums and squared gradient sums.
    z, n = (np.zeros((BUCKETS + 1, len(languages))) for _ in "zn")

    def leader(rows: np.ndarray) -> np.ndarray:
        zr = z[rows]
        return np.where(np.abs(zr) <= l1, 0.0, (np.sign(zr) * l1 - zr) / ((1 + np.sqrt(n[rows])) / alpha + l2))

    for _ in range(epochs):
        for i, (buckets, x) in enumerate(vectors):
            if i % held_back == 0 and len(vectors) >= held_back:
                continue
            rows, x = np.append(buckets, BUCKETS), np.append(x, [[1.0]], axis=0)
            w = leader(rows)
            error = _softmax((x * w).sum(axis=0))
            error[labels[i]] -= 1
            g = x * error
            before, squared = n[rows], g * g
            z[rows] += g - (np.sqrt(before + squared) - np.sqrt(before)) / alpha * w
            n[rows] = before + squared
    w = leader(np.arange(BUCKETS + 1))
    model = Model(languages, (w[:-1] * idf[:, None]).astype(np.float32), w[-1])
    kept = range(0, len(texts), held_back)
    logits, truth = np.array([model.logits(ngrams(texts[i])) for i in kept]), np.array([labels[i] for i in kept])
    if len(truth):
        loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean()
        model.temperature = float(min(np.exp(np.linspace(-7, 3, 201)), key=loss))
    if len(texts) >= held_back:
        seen = np.zeros((len(languages), BUCKETS))
        learned = [i for i in range(len(texts)) if i % held_back]
        for i in learned:
            seen[labels[i], vectors[i][0]] += 1
        sizes = np.bincount([labels[i] for i in learned], minlength=len(languages))
        model.usual = (seen / np.maximum(sizes, 1)[:, None]).max(axis=0).astype(np.float32)
        model.usual_text = float(np.median([model.usual[ngrams(texts[i])].mean() for i in kept if texts[i]] or [0.0]))
    return model


def _document_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many texts each bucket occurs, over all of ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                seen = np.zeros(BUCKETS, bool)
                seen[ngrams(text.as_py() or "")] = True
                total += seen
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found])], names=["bucket", "texts"])

    counts = docs.select("text").mapInArrow(count, "bucket long, texts long").groupBy("bucket").agg(F.sum("texts").alias("texts")).toPandas()
    total = np.zeros(BUCKETS)
    total[counts["bucket"].to_numpy(int)] = counts["texts"]
    return total


def train(docs: DataFrame, *, texts_per_language: int = 1_500, **settings: float) -> Model:
    """A model of the languages in ``docs`` (``text, lang``); rows without either teach nothing.

    At most about ``texts_per_language`` different texts of each language, picked by a hash of the text, are fitted
    in one task; a language with fewer gives all it has. Document frequencies cover every text.
    """
    docs = docs.select("text", "lang").where("text is not null and lang is not null")
    sizes = saved(docs.groupBy("lang").count().withColumnRenamed("lang", "of"))
    languages = sorted(r["of"] for r in sizes.collect())
    if not languages:
        return Model([], np.zeros((BUCKETS, 0)), np.zeros(0))
    frequencies = _document_frequencies(docs)
    idf = np.log((1 + sum(r["count"] for r in sizes.collect())) / (1 + frequencies)) + 0.1
    order = F.xxhash64("text")
    sample = docs.join(sized(sizes), F.col("lang") == F.col("of")).where(
        F.pmod(order, F.lit(1 << 30)) / F.lit(1 << 30) * F.col("count") < texts_per_language).select("text", "lang").distinct()

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for b in batches for r in zip(b["text"].to_pylist(), b["lang"].to_pylist())]
        m = fit([t for t, _ in rows], [languages.index(x) for _, x in rows], languages, idf, **settings)
        usual = np.zeros(BUCKETS, np.float32) if m.usual is None else m.usual
        yield pa.record_batch([*(pa.array([x.tobytes()]) for x in (m.weights, m.bias, usual)), pa.array([m.temperature]), pa.array([m.usual_text])],
                              names=["weights", "bias", "usual", "temperature", "usual_text"])

    row = sample.select("text", "lang", order.alias("order")).repartition(1).sortWithinPartitions("order", "text", "lang").mapInArrow(
        learn, "weights binary, bias binary, usual binary, temperature double, usual_text double").first()
    return Model(languages, np.frombuffer(row.weights, np.float32).reshape(BUCKETS, -1), np.frombuffer(row.bias), row.temperature,
                 np.frombuffer(row.usual, np.float32), row.usual_text)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, lang_pred, score, familiar`` of every row of ``docs`` (``doc_id, text``).

    The score is the probability of the predicted language, given that the text is in one of the learned ones.
    ``familiar`` tells whether it is: near 1 for ordinary texts, below ``FAMILIAR`` for other languages. A text that is null or has no letter is
    ``und`` with score 0, as is every text if the model knows no language.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t.as_py()) for t in batch["text"]]
            languages, scores, familiar = zip(*found) if found else ((), (), ())
            yield pa.record_batch([batch["doc_id"], pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array(familiar, pa.float64())],
                                  names=["doc_id", "lang_pred", "score", "familiar"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        predict, "doc_id long, lang_pred string, score double, familiar double")


def keep_identified(docs: DataFrame, least: float = 0.35) -> DataFrame:
    """The rows of ``docs``, unchanged, that are in a language which ``docs`` has labelled texts of.

    Rejected are texts that look unlike all of these languages, score less than ``least``, or are null or without letters. The
    limit is low on purpose: a clean text that mixes two languages stays. Rows are matched by text, not by id; an empty
    table stays empty.
    """
    digest = F.xxhash64("text")
    unclear = identify(docs.select(digest.alias("doc_id"), "text"), train(docs)).where(
        (F.col("lang_pred") == UNKNOWN) | (F.col("score") < least) | (F.col("familiar") < FAMILIAR))
    unclear = saved(unclear.select(F.col("doc_id").alias("unclear_text")).distinct())
    return docs.join(sized(unclear), digest == F.col("unclear_text"), "left_anti")
