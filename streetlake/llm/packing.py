"""Bounded-space best-fit packing of tokenized documents into training sequences.

Documents become runs of token ids closed by an end id. Only runs longer than a sequence are cut. Each
task then packs its share online: a fixed number of sequences stay open, found through a bitset keyed
by free space, and a piece goes where it leaves the least room. When all are open and none fits, the
fullest closes. Only lengths and checksums are shuffled, never token ids, unless they are asked for.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetlake.llm.tokens import encoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class OpenSequences:
    """The sequences still open in one task: stacks by free space, and a bitset of non-empty stacks."""

    def __init__(self, size: int, most: int):
        self.size, self.most = size, most
        self.free: list[list[int]] = [[] for _ in range(size + 1)]
        self.bits = self.open = self.made = 0

    def _take(self, free: int) -> int:
        stack = self.free[free]
        number = stack.pop()
        self.open -= 1
        if not stack:
            self.bits ^= 1 << free
        return number

    def place(self, length: int) -> tuple[int, int]:
        """Number of the sequence that takes a piece, and the piece's offset in it."""
        fits = self.bits >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            number = self._take(free)
        else:
            free, number = self.size, self.made
            self.made += 1
        left = free - length
        if left:
            if self.open == self.most:
                self._take((self.bits & -self.bits).bit_length() - 1)
            self.free[left].append(number)
            self.bits |= 1 << left
            self.open += 1
        return number, self.size - free


def pieces(docs: DataFrame, ranks_file: str, size: int, end_id: int, with_ids: bool) -> DataFrame:
    """One row per piece; the first piece of a cut document takes what the others leave."""
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(ranks_file), end_id.to_bytes(4, "little")
        for batch in batches:
            out: list[tuple] = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode.ids(text.as_py() or "") + end
                n = len(ids) // 4
                starts = [0, *range(n % size or size, n, size)]
                for k, (a, b) in enumerate(zip(starts, [*starts[1:], n])):
                    part = ids[4 * a:4 * b]
                    out.append((doc_id, k, a, b - a, zlib.crc32(part), *([part] if with_ids else [])))
            columns = list(zip(*out)) or [[]] * len(schema)
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    kinds = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
    schema = pa.schema(kinds + ([("ids", pa.binary())] if with_ids else []))
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        tokenize, PIECES + (", ids binary" if with_ids else ""))


def pack(docs: DataFrame, ranks_file: str, *, size: int = 1024, end_id: int = 2, open_sequences: int = 2048,
         docs_per_task: int = 50_000, with_ids: bool = False) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, sequence_id, offset``, and ``ids`` if asked for.

    ``docs`` needs ``doc_id, text``; other columns are ignored. A null or empty text is a document of
    its end id alone. Repeated rows are packed each. Every sequence is filled from offset 0 without gaps
    by the rows that name it. An empty table gives no rows.
    """
    groups = 1 + docs.count() // docs_per_task
    rows = pieces(docs, ranks_file, size, end_id, with_ids).withColumn("order", F.xxhash64("doc_id", "piece", "ids_crc32"))
    rows = rows.withColumn("group", F.pmod(F.xxhash64("order"), F.lit(groups)))
    rows = rows.repartition(groups, "group").sortWithinPartitions("group", "order", "doc_id", "piece")

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, bins = None, OpenSequences(size, open_sequences)
        for frame in frames:
            placed = []
            for g, length in zip(frame["group"].tolist(), frame["length"].tolist()):
                if g != group:
                    group, bins = g, OpenSequences(size, open_sequences)
                number, offset = bins.place(length)
                placed.append(((g << 40) + number, offset))
            frame = frame.drop(columns=["group", "order"])
            yield frame.assign(sequence_id=[p[0] for p in placed], offset=[p[1] for p in placed])

    return rows.mapInPandas(place, PIECES + (", ids binary" if with_ids else "") + ", sequence_id long, offset long")
