"""64-bit codes of words and word sequences, and bounded filters over them, for work in numpy.

Texts are UTF-8 bytes. Two different sequences share a code with a chance of
one in 2**64.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_WORDS = 1 << 17
LONGEST_REMEMBERED = 64
FILTER_BITS = 25
STEP = np.uint64(0x9E3779B97F4A7C15)


class WordCodes(dict):
    """The code of each word; remembers short words up to a fixed number, so memory stays bounded."""

    def __init__(self, seed: int = 0):
        self.seed = seed

    def __missing__(self, word: bytes) -> int:
        code = xxhash.xxh64_intdigest(word, self.seed)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= MOST_WORDS:
                self.clear()
            self[word] = code
        return code

    def encode(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def sequence_codes(codes: np.ndarray, size: int) -> np.ndarray:
    """One code for every run of ``size`` consecutive codes."""
    count = max(len(codes) - size + 1, 0)
    out = np.full(count, size, np.uint64)
    for i in range(size):
        out = out * STEP + codes[i : i + count]
    return out


def key_filter(keys: DataFrame, key: str) -> np.ndarray:
    """A filter over the 64-bit numbers in column ``key``: a bitmap of 4 MB, however many there are.

    Every key passes ``may_contain``; others pass by chance, more of them the
    more keys there are, so users check what passes.
    """
    bit = F.col(key).bitwiseAND((1 << FILTER_BITS) - 1)
    flag = F.expr("shiftleft(1L, cast(bit & 63 AS int))")
    words = keys.select(bit.alias("bit")).select(F.shiftright("bit", 6).alias("word"), flag.alias("flag"))
    found = words.groupBy("word").agg(F.bit_or("flag").alias("flags")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bits[found["word"].to_numpy()] = found["flags"].to_numpy().view(np.uint64)
    return bits


def may_contain(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the unsigned 64-bit ``keys`` pass the filter."""
    low = keys & np.uint64((1 << FILTER_BITS) - 1)
    return (bits[low >> np.uint64(6)] >> (low & np.uint64(63)) & np.uint64(1)).astype(bool)


def passes(bits: np.ndarray, key: Column) -> Column:
    """``may_contain`` for a bigint column without nulls."""

    @F.arrow_udf("boolean")
    def test(keys):
        import pyarrow as pa

        return pa.array(may_contain(bits, keys.to_numpy(zero_copy_only=False).view(np.uint64)))

    return test(key)
