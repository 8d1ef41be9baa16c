import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from conftest import tables
from streetlake.llm import packing
from streetlake.llm.tokens import Encoder

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _tokenizer():
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    t.encode_special_tokens = True
    return t


def _check(rows, ids_of, size):
    """Pieces restore every document, and sequences are full without gaps or overlaps."""
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        docs[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(docs) == set(ids_of)
    for doc_id, pieces in docs.items():
        ids, at = ids_of[doc_id], 0
        for k, r in enumerate(sorted(pieces, key=lambda r: r.piece)):
            assert (r.piece, r.start) == (k, at)
            assert r.length == size or k == 0
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at:at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= size
    return sum(map(len, ids_of.values())), len(sequences)


def test_pieces_restore_documents(spark):
    docs = spark.read.parquet(tables("odd") + "/documents.parquet")
    texts = {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}
    t = _tokenizer()
    ids = {i: t.encode(x, add_special_tokens=False).ids + [2] for i, x in texts.items()}
    tokens, sequences = _check(packing.pack(docs, RANKS).collect(), ids, 1024)
    assert sequences <= 1.02 * tokens / 1024 + 1


def test_odd_texts_give_the_tokenizers_ids():
    # Made up for the test: every kind of white space, special token text, contractions, long words.
    texts = ["", " ", "  a", "a  ", "\n\n a\n b", "a b   c", "x\x1fy \x1c z", "　　a", "it's  I'll\t'd", "<|endoftext|> a",
             "a" * 5000, "ß é 字字 字 \U0001f600", "1,000.5 %%% \r\n x", "a\x85 b", "  a", "\x00 ﻿ a"]
    encode, t = Encoder(RANKS), _tokenizer()
    for text in texts * 2:
        assert np.frombuffer(encode.ids(text), "<u4").tolist() == t.encode(text, add_special_tokens=False).ids, repr(text)


def test_ids_repeats_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b", "x"), (1, None, "x"), (1, None, "x")], "doc_id long, text string, length string")
    rows = packing.pack(docs, RANKS, size=2, with_ids=True).collect()
    assert sorted(len(r.ids) // 4 for r in rows) == [1, 1, 1, 2]
    assert packing.pack(docs.limit(0), RANKS).count() == 0


def test_the_fullest_closes_first():
    bins = packing.OpenSequences(10, 2)
    assert [bins.place(n) for n in (6, 7, 8, 3, 2)] == [(0, 0), (1, 0), (2, 0), (0, 6), (2, 8)]
