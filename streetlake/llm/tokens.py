"""Token ids of whole texts from a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import re
from functools import cache

import numpy as np
import tiktoken

# The vocabulary's own split pattern, and the white space it knows.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CACHED = 400_000


class Encoder(dict):
    """Text to token ids, as little-endian unsigned 32-bit numbers in bytes.

    No token crosses the start of a word, so a text is cut there and the ids of each distinct piece
    are looked up: words repeat far more often than texts. The table is emptied when it is full.
    """

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encode = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._pieces = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+").findall

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self._encode(piece), "<u4").tobytes()
        if len(piece) < 64:
            self[piece] = ids
        return ids

    def ids(self, text: str) -> bytes:
        if len(self) > CACHED:
            self.clear()
        return b"".join(map(self.__getitem__, self._pieces(text)))


@cache
def encoder(ranks_file: str) -> Encoder:
    """One encoder per worker process and vocabulary file."""
    return Encoder(ranks_file)
