"""Vectorised hashing of words and word sequences inside tasks."""

from __future__ import annotations

from functools import cache

import numpy as np
import xxhash

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
CACHED = 400_000


def mixed(x: np.ndarray) -> np.ndarray:
    """Bits spread over the whole number (a multiply and xor-shift finalizer)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


class WordHashes(dict):
    """Word (bytes) to a 64-bit hash; the table is emptied when it is full."""

    def __missing__(self, word: bytes) -> int:
        h = self[word] = xxhash.xxh3_64_intdigest(word)
        return h

    def of(self, text: bytes | None) -> np.ndarray:
        """Hashes of the words of a text between ASCII white space, A-Z lower-cased."""
        if len(self) > CACHED:
            self.clear()
        words = (text or b"").lower().split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


@cache
def word_hashes() -> WordHashes:
    """One table per worker process."""
    return WordHashes()
