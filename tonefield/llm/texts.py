"""Words and shingles of texts, as bytes and 64-bit hashes.

A word is a maximal run of characters other than the six ASCII white-space
characters (tab, line feed, vertical tab, form feed, carriage return, space).
These are the separators of ``bytes.split``, and ``bytes.lower`` changes A-Z
alone, so both work on UTF-8 without decoding it.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Multipliers of the 64-bit finalizer of splitmix, and its increment.
MIX_A, MIX_B, GOLDEN = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB), np.uint64(0x9E3779B97F4A7C15)


def utf8(text: Column) -> Column:
    """The text as UTF-8 bytes; null is the empty text."""
    return F.coalesce(text.cast("string").cast("binary"), F.lit(b""))


def word_count(text: Column) -> Column:
    """Number of words (long); null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * MIX_A
    x = (x ^ (x >> np.uint64(27))) * MIX_B
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """64-bit hash of each word, remembered for up to ``limit`` words."""

    def __init__(self, limit: int = 400_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def shingle_set(words: list[bytes], size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of runs of ``size`` words.

    A text with fewer words gives one hash of its whole word sequence, and a
    text without words gives none.
    """
    if not words:
        return np.empty(0, np.uint64)
    size = min(size, len(words))
    h = hashes.of(words)
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        runs = mix(runs * GOLDEN + h[i:i + len(runs)])
    return np.unique(runs)
