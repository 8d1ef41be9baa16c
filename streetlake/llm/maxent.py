"""Language-model scores from a hashed maximum-entropy model with class-factored softmax.

Vocabulary. Word counts cover every training text. The most frequent words are symbols of their own; all
others share a symbol by their ending, and within it a word's probability follows its count.

Model. The next symbol depends on hashed features of the words before it: the last word, the last two,
and skips over one and two words. Its class comes first, then the symbol within the class, each by a
softmax over 64 choices, so a score needs 128 weights a feature instead of 4096.

Training. How often each feature meets each choice is counted over every training text; these counts set
the starting weights. Then every text is learned from once, in rounds: a round's texts are dealt to shards
of bounded size, as many as the texts need. Each shard improves the current weights by adaptive gradient
steps, and their average becomes the next round's weights.

Scoring. Tasks hold the counts of frequent words. The rest, few in each text, are joined by shuffling.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetlake.llm.frames import saved
from streetlake.llm.hashing import MULTIPLIER, mixed

SIDE = 64  # classes, and symbols in each
ENDINGS = 2 * SIDE
OWN_SYMBOLS = SIDE * SIDE - ENDINGS
FREQUENT = 1 << 19
START = SIDE * SIDE
PAIRS = 1 << 12
END = -1  # id of the end of a text
CHUNK = 1024
SHARD = 1 << 20  # symbols that one shard learns from, about
PACK = 64  # texts in a row of symbols
PLAIN_BYTES = 1 << 18  # of text hashed at a time, about
FIRST = 1 << 15  # marks a text's first symbol
PIECE = 1 << 15  # cells of a table summed together
TOGETHER = 64  # tasks whose tables one task sums


# A-Z lower-cased, and all white space between words as spaces.
PLAIN = bytes(32 if b in b" \t\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
LETTERS = 64
# What each letter adds to a word's hash, by place in the word.
LETTER_VALUES = np.arange(1, 257, dtype=np.uint64) * (mixed(np.arange(1, LETTERS + 1, dtype=np.uint64) * MULTIPLIER) | np.uint64(1))[:, None]


def _hashed(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and 64-bit id of every word of a ``PLAIN`` text; an id's lowest bits tell the word's ending."""
    data = np.frombuffer(text, np.uint8)
    inside = np.zeros(len(data) + 2, bool)
    np.not_equal(data, 32, out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, starts
    sizes = ends - starts
    # Longest words first, so that those with a letter at a given place are the first ones.
    letters = np.minimum(sizes, LETTERS + 1)
    ranked = np.argsort(-letters.astype(np.int8), kind="stable")
    at, sums = starts[ranked], np.zeros(len(starts), np.uint64)
    for place, n in enumerate((len(letters) - np.cumsum(np.bincount(letters)))[:LETTERS]):
        sums[:n] += LETTER_VALUES[place].take(data.take(at[:n] + place))
    ids = np.empty_like(sums)
    ids[ranked] = sums
    for k in np.flatnonzero(sizes > LETTERS):
        ids[k] = xxhash.xxh3_64_intdigest(text[starts[k]:ends[k]])
    ending = sum((data[np.maximum(ends - 1 - k, 0)].astype(np.uint64) + np.uint64(1)) * (sizes > k) << np.uint64(9 * k) for k in range(3))
    low = np.uint64(ENDINGS - 1)
    return starts, (mixed(ids) & ~low | mixed(ending * MULTIPLIER) & low).view(np.int64)


def word_ids(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words of ``texts``, ``END`` after each text, and every one's place in its text."""
    plain = b" ".join(t or b"" for t in texts).translate(PLAIN)
    found, start = [], 0
    while start < len(plain):
        end = plain.find(b" ", start + PLAIN_BYTES)
        end = len(plain) if end < 0 else end
        starts, ids = _hashed(plain[start:end])
        found.append((starts + start, ids))
        start = end
    starts, ids = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
    ends = np.searchsorted(starts, np.cumsum([len(t or b"") + 1 for t in texts], dtype=np.int64))
    sizes = np.diff(ends, prepend=0) + 1
    return np.insert(ids, ends, END), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


@dataclass
class Vocabulary:
    """Frequent words (sorted ids and counts), the symbol of those that have one, and what the rest add up to."""
    ids: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray  # by position in ids; -1 without a symbol
    endings: np.ndarray  # smoothed count of all other words, by ending
    tokens: int
    distinct: int

    def __post_init__(self):
        # Ids are spread evenly, so their leading bits tell almost where they are.
        self.shift = 64 - max(1, len(self.ids).bit_length())
        self.first = np.searchsorted(self.ids >> self.shift, np.arange(-1 << 63 - self.shift, 1 << 63 - self.shift))

    def _places(self, ids: np.ndarray) -> np.ndarray:
        """``np.searchsorted(self.ids, ids)``"""
        at = self.first.take((ids >> self.shift) + (1 << 63 - self.shift))
        behind = np.arange(len(ids))
        while len(behind := behind[at[behind] < len(self.ids)]) and len(behind := behind[self.ids[at[behind]] < ids[behind]]):
            at[behind] += 1
        return at

    def look_up(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position in ``ids`` or -1, and symbol."""
        at = self._places(ids)
        at[at == len(self.ids)] = 0
        at = np.where(self.ids[at] == ids, at, -1) if len(self.ids) else np.full(len(ids), -1)
        symbols = self.symbols[at] if len(self.ids) else at
        return at, np.where((at < 0) | (symbols < 0), OWN_SYMBOLS + (ids & (ENDINGS - 1)), symbols)


def count_words(docs: DataFrame) -> DataFrame:
    """``id, count`` of every word, and of text ends, over all of ``docs`` (``text``)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, counts = np.unique(word_ids(batch["text"].cast(pa.binary()).to_pylist())[0], return_counts=True)
            yield pa.record_batch([pa.array(ids), pa.array(counts)], names=["id", "count"])

    return docs.select(F.col("text").cast("string")).mapInArrow(count, "id long, count long").groupBy("id").agg(F.sum("count").alias("count"))


def _least_count(levels: pd.DataFrame, most: int) -> int:
    """The lowest count that at most ``most`` words reach."""
    levels = levels.sort_values("count", ascending=False)
    fits = levels[levels["words"].cumsum() <= most]
    return int(fits["count"].min()) if len(fits) else int(levels["count"].max() + 1) if len(levels) else 1


def vocabulary(counts: DataFrame) -> Vocabulary:
    """The driver's share of the counts: at most ``FREQUENT`` words and ``ENDINGS`` sums."""
    levels = counts.groupBy("count").agg(F.count(F.lit(1)).alias("words")).toPandas()
    least, own = _least_count(levels, FREQUENT), _least_count(levels, OWN_SYMBOLS)
    frequent = counts.where(F.col("count") >= least).toPandas().sort_values("id")
    ids, found = frequent["id"].to_numpy(np.int64), frequent["count"].to_numpy(np.int64)
    symbols = np.full(len(ids), -1)
    ranked = np.lexsort((ids, -found))[: int((found >= own).sum())]
    symbols[ranked] = np.arange(len(ranked))
    rest = counts.where(F.col("count") < own).groupBy(F.col("id").bitwiseAND(ENDINGS - 1).alias("ending")).agg(F.sum(F.col("count") + 0.5).alias("n")).toPandas()
    endings = np.full(ENDINGS, 0.5)  # for words never seen
    endings[rest["ending"].to_numpy(int)] += rest["n"].to_numpy(float)
    return Vocabulary(ids, found, symbols, endings, int((levels["count"] * levels["words"]).sum()), int(levels["words"].sum()))


class Weights:
    """Weight rows of the class softmax and of the softmax within a class."""

    def __init__(self, classes: np.ndarray | None = None, members: np.ndarray | None = None):
        self.classes = np.zeros((1 + 3 * (START + 1) + PAIRS, SIDE), np.float32) if classes is None else classes
        self.members = np.zeros((SIDE + 2 * PAIRS, SIDE), np.float32) if members is None else members

    @staticmethod
    def features(symbols: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Active rows of both tables for each symbol; ``places`` counts symbols from their text's start."""
        before = [np.where(places >= k, np.roll(symbols, k), START) for k in (1, 2, 3)]
        pair = (mixed(before[0].astype(np.uint64) * MULTIPLIER + before[1].astype(np.uint64)) % np.uint64(PAIRS)).astype(np.int64)
        for_class = np.stack([np.zeros_like(symbols), *(1 + k * (START + 1) + b for k, b in enumerate(before)), 1 + 3 * (START + 1) + pair])
        of = symbols // SIDE
        hashed = [(mixed(b.astype(np.uint64) * MULTIPLIER + of.astype(np.uint64) + np.uint64(k)) % np.uint64(PAIRS)).astype(np.int64)
                  for k, b in enumerate(before[:2])]
        return for_class, np.stack([of, SIDE + hashed[0], SIDE + PAIRS + hashed[1]])

    @staticmethod
    def _sums(table: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Summed weights of all choices of each symbol."""
        x = table.take(rows[0], axis=0)
        for r in rows[1:]:
            x += table.take(r, axis=0)
        return x

    @classmethod
    def choices(cls, table: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exponentials of the summed weights of each symbol's choices, up to a factor, and the sum of those."""
        ones = np.ones(SIDE, np.float32)
        e = cls._sums(table, rows)
        with np.errstate(over="ignore"):
            total = np.exp(e, out=e) @ ones
        if len(e) and not (total.min() > 1e-30 and total.max() < 1e30):
            e = cls._sums(table, rows)
            e -= e.max(axis=1, keepdims=True)
            total = np.exp(e, out=e) @ ones
        return e, total

    @classmethod
    def _log_totals(cls, table: np.ndarray, powers: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Logarithm of the summed exponentials of each symbol's choices; ``powers`` are those of ``table``."""
        product = powers.take(rows[0], axis=0)
        with np.errstate(over="ignore", under="ignore", invalid="ignore"):
            for r in rows[1:-1]:
                product *= powers.take(r, axis=0)
            total = np.einsum("ij,ij->i", product, powers.take(rows[-1], axis=0))
        if total.min() > 1e-5 and total.max() < 1e30:
            return np.log(total)
        x = cls._sums(table, rows)
        most = x.max(axis=1)
        return most + np.log(np.exp(x - most[:, None]).sum(axis=1))

    def log10(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Log probability of each symbol after those before it."""
        out = np.zeros(len(symbols))
        for table, rows, truth in zip((self.classes, self.members), self.features(symbols, places), (symbols // SIDE, symbols % SIDE)):
            if table is self.classes:  # its first feature is always the same row, so the second can hold it
                table = table.copy()
                table[1:START + 2] += table[0]
                rows = rows[1:]
            # Products of larger powers could lose choices that count.
            powers = np.exp(table) if table.max() < 20 else np.full_like(table, np.nan)
            for i in range(0, len(symbols), CHUNK):
                part = slice(i, i + CHUNK)
                out[part] += table.ravel().take(rows[:, part] * SIDE + truth[part]).sum(axis=0) - self._log_totals(table, powers, rows[:, part])
        return out / np.log(10)

    @classmethod
    def started(cls, counts: np.ndarray, blend: float = 0.5, smoothing: float = 5.0) -> Weights:
        """Weights from the sums of ``feature_counts``.

        A feature's weight for a choice is the logarithm of how much more often the two meet than they would if
        the feature told nothing. ``blend`` shrinks it, because the features of a symbol tell partly the same.
        """
        w = cls()
        c, m, of = np.split(counts.reshape(-1, SIDE), np.cumsum([len(w.classes), len(w.members)]))
        usual = (c[0] + 0.5) / (c[0] + 0.5).sum()
        within = (m[:SIDE] + 0.5) / (m[:SIDE] + 0.5).sum(axis=1, keepdims=True)
        w.classes[0], w.members[:SIDE] = np.log(usual), np.log(within)
        w.classes[1:] = blend * np.log((c[1:] + smoothing * usual) / ((c[1:].sum(axis=1, keepdims=True) + smoothing) * usual))
        expected, least = of @ within, smoothing / SIDE
        w.members[SIDE:] = blend * np.log((m[SIDE:] + least) / (expected + least))
        return w

    def learn(self, symbols: np.ndarray, places: np.ndarray, rate: float, batch: int = 4096) -> None:
        """One pass of adaptive gradient steps."""
        squares = [np.full(len(t), 1e-3, np.float32) for t in (self.classes, self.members)]
        features = self.features(symbols, places)
        for i in range(0, len(symbols), batch):
            s = symbols[i:i + batch]
            for table, square, rows, truth in zip((self.classes, self.members), squares, features, (s // SIDE, s % SIDE)):
                rows = rows[:, i:i + batch]
                error, total = self.choices(table, rows)
                error /= total[:, None]
                error[np.arange(len(s)), truth] -= 1
                if table is self.classes:  # its first feature is always the same row
                    self._step(table, square, rows[0, :1], error.sum(axis=0, keepdims=True), rate)
                    rows = rows[1:]
                flat = rows.ravel()
                order = np.argsort(flat.astype(np.uint16), kind="stable")
                self._step(table, square, *_summed_rows(flat[order], order % len(s), error), rate)

    @staticmethod
    def _step(table: np.ndarray, square: np.ndarray, rows: np.ndarray, gradient: np.ndarray, rate: float) -> None:
        square[rows] += np.einsum("ij,ij->i", gradient, gradient) / SIDE
        gradient *= (rate / np.sqrt(square[rows]))[:, None]
        table[rows] = np.subtract(table.take(rows, axis=0), gradient, out=gradient)


def _summed_rows(keys: np.ndarray, rows: np.ndarray, values: np.ndarray, layers: int = 32) -> tuple[np.ndarray, np.ndarray]:
    """The different ones of sorted ``keys``, and for each the sum of the ``values`` that its ``rows`` name.

    Keys are ranked by their number of rows. Those with many are summed one by one; of the others all first rows are
    added at once, then all second rows, and so on.
    """
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    size = np.diff(first, append=len(keys))
    ranked = np.argsort(-size, kind="stable")
    first, size = first[ranked], size[ranked]
    total = values.take(rows[first], axis=0)
    many = np.searchsorted(-size, -layers)
    for k in range(many):
        total[k] = np.ones(size[k], np.float32) @ values.take(rows[first[k]:first[k] + size[k]], axis=0)
    for j in range(1, layers):
        upto = np.searchsorted(-size, -j)
        if upto <= many:
            break
        total[many:upto] += values.take(rows[first[many:upto] + j], axis=0)
    return keys[first], total


def _symbols(docs: DataFrame, words: Vocabulary) -> DataFrame:
    """``pack, symbols``: the symbols of all ``docs`` (``text``), a few texts to a row, numbered within a task."""
    sent = docs.sparkSession.sparkContext.broadcast(words)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = 0
        for batch in batches:
            rows = []
            for k in range(0, len(batch), PACK):
                ids, places = word_ids(batch["text"].slice(k, PACK).cast(pa.binary()).to_pylist())
                rows.append((sent.value.look_up(ids)[1] | np.where(places == 0, FIRST, 0)).astype(np.uint16).tobytes())
            yield pa.record_batch([pa.array(range(pack, pack + len(rows)), pa.int64()), pa.array(rows, pa.binary())], names=["pack", "symbols"])
            pack += len(rows)

    return docs.select(F.col("text").cast("string")).mapInArrow(encode, "pack long, symbols binary")


def _read(packs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of rows of ``_symbols``, and each one's place in its text."""
    marked = np.frombuffer(b"".join(packs), np.uint16).astype(np.int64)
    at = np.arange(len(marked))
    return marked & (FIRST - 1), at - np.maximum.accumulate(np.where(marked & FIRST, at, 0))


def _pieces(table: np.ndarray) -> pa.RecordBatch:
    parts = [table[i:i + PIECE].astype(np.float32).tobytes() for i in range(0, len(table), PIECE)]
    return pa.record_batch([pa.array(range(len(parts)), pa.int64()), pa.array(parts, pa.binary())], names=["piece", "cells"])


def _summed(pieces: DataFrame, tasks: int) -> tuple[np.ndarray, int]:
    """The sum of the tables of up to ``tasks`` tasks, and how many there were.

    Executors add them up piece by piece, a few tasks' at a time, until one table is left.
    """
    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(len(rows["cells"].iloc[0]) // 4)
        for cells in rows["cells"]:
            total += np.frombuffer(cells, np.float32)
        return pd.DataFrame({"piece": rows["piece"].iloc[:1], "task": rows["task"].iloc[:1], "cells": [total.astype(np.float32).tobytes()],
                             "tables": [rows["tables"].sum()]})

    pieces = pieces.withColumn("task", F.spark_partition_id().cast("long")).withColumn("tables", F.lit(1).cast("long"))
    while True:
        pieces = pieces.withColumn("task", F.floor(F.col("task") / TOGETHER)).groupBy("piece", "task").applyInPandas(
            add, "piece long, task long, cells binary, tables long")
        tasks = -(-tasks // TOGETHER)
        if tasks <= 1:
            break
    found = sorted(pieces.collect())
    return np.frombuffer(b"".join(r.cells for r in found), np.float32), found[0].tables if found else 0


def feature_counts(coded: DataFrame, tasks: int) -> np.ndarray:
    """Counted in ``tasks`` tasks at most: how often each row of both weight tables meets each choice, then how often each hashed row of the second meets each class."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = Weights()
        sizes = w.classes.size, w.members.size, w.members.size - SIDE * SIDE
        totals = [np.zeros(n, np.int64) for n in sizes]
        for batch in batches:
            for pack in batch["symbols"]:
                symbols, places = _read([pack.as_py()])
                for_class, for_member = Weights.features(symbols, places)
                of, member = symbols // SIDE, symbols % SIDE
                for total, rows, choice in zip(totals, (for_class, for_member, for_member[1:] - SIDE), (of, member, of)):
                    np.add.at(total, (rows * SIDE + choice).ravel(), 1)
        yield _pieces(np.concatenate(totals))

    return _summed(coded.coalesce(tasks).mapInArrow(count, "piece long, cells binary"), tasks)[0]


def train(docs: DataFrame, words: Vocabulary, *, rounds: int = 2, rate: float = 0.03) -> Weights:
    """Weights from all ``docs`` (``text``): each text is counted, and learned from in one of the rounds."""
    coded = saved(_symbols(docs, words))
    shards = -(-words.tokens // SHARD)
    counts = feature_counts(coded, max(1, shards))
    weights = Weights.started(counts) if counts.any() else Weights()
    for k in range(rounds):
        sent = coded.sparkSession.sparkContext.broadcast((weights.classes, weights.members))

        def improve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            packs = [p for b in batches for p in b["symbols"].to_pylist()]
            if packs:
                own = Weights(*(t.copy() for t in sent.value))
                own.learn(*_read(packs), rate / (1 + k))
                yield _pieces(np.concatenate([own.classes.ravel(), own.members.ravel()]))

        tasks = max(1, -(-shards // rounds))
        dealt = coded.where(F.col("pack") % rounds == k).repartition(tasks)
        total, tables = _summed(dealt.mapInArrow(improve, "piece long, cells binary"), tasks)
        if tables:
            classes, members = np.split((total / tables).reshape(-1, SIDE), [len(weights.classes)])
            weights = Weights(classes.astype(np.float32), members.astype(np.float32))
        sent.unpersist()
    return weights


def score(docs: DataFrame, counts: DataFrame, words: Vocabulary, weights: Weights) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` of each text (``doc_id, text``).

    ``score`` is the model's log10 probability of the text and its end, ``base_score`` that of smoothed
    word counts. A null text is empty: its end is its only token. Each row is scored, repeated ones and those without an id too.
    """
    log_counts = np.log10(words.counts + 0.5)
    own = words.symbols >= 0
    log_endings = np.log10(words.endings)
    sent = docs.sparkSession.sparkContext.broadcast((words, weights, log_counts, own, log_endings))
    schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("known", pa.int64()), ("base", pa.float64()),
                        ("model", pa.float64()), ("rare", pa.list_(pa.int64()))])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, weights, log_counts, own, log_endings = sent.value
        for whole in batches:
            for k in range(0, len(whole), 500):
                batch = whole.slice(k, 500)
                texts = [t.as_py() or b"" for t in batch["text"].cast(pa.binary())]
                ids, places = word_ids(texts)
                at, symbols = words.look_up(ids)
                frequent = at >= 0
                base = np.where(frequent, log_counts[at] if len(log_counts) else 0.0, 0.0)
                model = weights.log10(symbols, places)
                shared = symbols >= OWN_SYMBOLS
                model[shared] += base[shared] - log_endings[symbols[shared] - OWN_SYMBOLS]
                starts = np.flatnonzero(places == 0)
                sums = [np.add.reduceat(x, starts) for x in (np.ones(len(ids), np.int64), frequent.astype(np.int64), base, model)]
                rare = [part[~f] for part, f in zip(np.split(ids, starts[1:]), np.split(frequent, starts[1:]))]
                yield pa.record_batch([batch["row"], batch["doc_id"], *map(pa.array, sums), pa.array(rare, pa.list_(pa.int64()))], schema=schema)

    measured = saved(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        measure, "row long, doc_id long, n_tokens long, known long, base double, model double, rare array<long>"))
    rare = measured.select("row", F.explode("rare").alias("id")).groupBy("row", "id").agg(F.count(F.lit(1)).alias("times"))
    # What is missing for rare words is the same in both scores: the logarithm of their count.
    found = rare.join(counts, "id", "left").groupBy("row").agg(
        F.sum(F.when(F.col("count") > 0, F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("more"))
    total = float(np.log10(words.tokens + 0.5 * (words.distinct + 1)))
    more = F.coalesce("more", F.lit(0.0))
    return measured.join(found, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(words.tokens).cast("long").alias("train_tokens"), (F.col("base") + more - F.col("n_tokens") * total).alias("base_score"),
        (F.col("model") + more).alias("score"))


def learn_and_score(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Scores of all ``docs`` by a model of ``training``; see ``score``."""
    counts = saved(count_words(training))
    words = vocabulary(counts)
    return score(docs, counts, words, train(training, words))
