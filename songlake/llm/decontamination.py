"""Finds benchmark items in documents by SimHash of item-sized windows.

A document leaks an item when a window of as many words as the item has a
weighted Jaccard similarity of at least ``similarity`` with it, on shingles of
``SHINGLE`` words weighted by their number of occurrences.

Windows and items get 64-bit SimHash fingerprints. The items' fingerprints are
indexed in ``RADIUS + 1`` blocks of bits: fingerprints that differ in at most
``RADIUS`` bits agree on one block, so the index yields every item within the
radius, and the exact similarity then verifies each. Only windows that share
a shingle with an item of their size are fingerprinted, as all others have
similarity 0. At similarity 0.8 fingerprints differ in 10 of 64 bits on
average, and in more than ``RADIUS`` for one window in some thousands.

Documents stay in place. The items go to every task, in blocks of at most
``ITEM_CHARACTERS`` characters, each of which takes one pass over the texts.

Defined results for odd rows: words are runs of letters and digits in lower
case; a null, empty or wordless text or item matches nothing; an item of fewer
than ``SHINGLE`` words is one shingle; a document shorter than the item is one
window; equal items are all reported.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 5
RADIUS = 20
ITEM_CHARACTERS = 1 << 23
WINDOWS_AT_ONCE = 1 << 12
WORD = re.compile(r"\w+")
LEAKS = "array<struct<item: int, similarity: double, start_word: int, window_words: int>>"


def word_hashes(text: str) -> np.ndarray:
    words = WORD.findall(text.lower())
    return np.fromiter((xxhash.xxh3_64_intdigest(w.encode("utf-8", "replace")) for w in words), np.uint64, len(words))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Well-mixed hashes of each run of ``size`` words."""
    n = max(0, len(words) - size + 1)
    mixed = np.zeros(n, np.uint64)
    for i in range(size):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + words[i : i + n]
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def fingerprints(shingles: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """SimHash of ``length`` shingles from each start; starts ascend."""
    part = shingles[starts[0] : starts[-1] + length]
    bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    sums = np.zeros((len(part) + 1, 64), np.int32)
    np.cumsum(bits, axis=0, out=sums[1:])
    at = starts - starts[0]
    ones = sums[at + length] - sums[at]
    return np.packbits(2 * ones > length, axis=1, bitorder="little").view("<u8")[:, 0]


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two bags of shingles."""
    keys, where = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = np.bincount(where[: len(a)], minlength=len(keys)), np.bincount(where[len(a) :], minlength=len(keys))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``known``."""
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


class SameSizeItems:
    """Items of one number of words, with their fingerprints indexed by blocks of bits."""

    def __init__(self, words: int, items: list[tuple[int, np.ndarray]]):
        self.words, self.shingle = words, min(words, SHINGLE)
        self.numbers = [number for number, _ in items]
        self.shingles = [shingle_hashes(w, self.shingle) for _, w in items]
        self.any = np.unique(np.concatenate(self.shingles))
        length = words - self.shingle + 1
        self.prints = np.concatenate([fingerprints(s, np.zeros(1, np.int64), length) for s in self.shingles])
        edges = np.linspace(0, 64, RADIUS + 2).astype(int).tolist()
        self.blocks = [np.uint64(((1 << b) - 1) ^ ((1 << a) - 1)) for a, b in zip(edges, edges[1:])]
        self.index: list[dict[int, list[int]]] = []
        for block in self.blocks:
            by_value = defaultdict(list)
            for i, value in enumerate((self.prints & block).tolist()):
                by_value[value].append(i)
            self.index.append({value: np.array(own) for value, own in by_value.items()})

    def near(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (window, item) whose fingerprints differ in at most ``RADIUS`` bits."""
        met = np.zeros((len(windows), len(self.prints)), bool)
        for block, by_value in zip(self.blocks, self.index):
            values = windows & block
            for value, own in by_value.items():
                met[np.ix_(values == value, own)] = True
        w, i = np.nonzero(met)
        close = np.bitwise_count(windows[w] ^ self.prints[i]) <= RADIUS
        return w[close], i[close]

    def leaks(self, shingles: np.ndarray, hits: np.ndarray, similarity: float) -> dict[int, tuple[float, int, int]]:
        """Best similarity, its first word and its words per leaked item; ``hits`` are positions of item shingles."""
        length = min(self.words - self.shingle + 1, len(shingles))
        last = len(shingles) - length
        edge = np.zeros(last + 2, np.int32)
        np.add.at(edge, np.clip(hits - length + 1, 0, last), 1)
        np.add.at(edge, np.minimum(hits, last) + 1, -1)
        starts = np.flatnonzero(np.cumsum(edge)[:-1])
        best: dict[int, tuple[float, int, int]] = {}
        runs = np.split(starts, np.flatnonzero(np.diff(starts) > length) + 1)
        for run in runs:
            for done in range(0, len(run), WINDOWS_AT_ONCE):
                part = run[done : done + WINDOWS_AT_ONCE]
                for w, i in zip(*self.near(fingerprints(shingles, part, length))):
                    start = int(part[w])
                    found = weighted_similarity(shingles[start : start + length], self.shingles[i])
                    if found >= similarity and found > best.get(self.numbers[i], (0.0,))[0]:
                        best[self.numbers[i]] = found, start, length + self.shingle - 1
        return best


class ItemIndex:
    """All items of a block, by their number of words."""

    def __init__(self, texts: tuple[str, ...]):
        by_words = defaultdict(list)
        for number, text in enumerate(texts):
            words = word_hashes(text)
            if len(words):
                by_words[len(words)].append((number, words))
        self.groups = [SameSizeItems(n, items) for n, items in sorted(by_words.items())]
        self.sizes = sorted({g.shingle for g in self.groups})
        self.slots, self.of = {}, {}
        for size in self.sizes:
            groups = [g for g in self.groups if g.shingle == size]
            known = np.unique(np.concatenate([g.any for g in groups]))
            slots = np.zeros(1 << 20, bool)
            slots[known >> np.uint64(44)] = True
            self.slots[size], self.of[size] = slots, (known, groups)

    def leaks(self, text: str, similarity: float) -> list[dict]:
        words, found = word_hashes(text), {}
        for size in self.sizes:
            shingles = shingle_hashes(words, size)
            known, groups = self.of[size]
            hits = np.flatnonzero(self.slots[size][shingles >> np.uint64(44)])
            hits = hits[among(shingles[hits], known)]
            for group in groups if len(hits) else []:
                own = hits[among(shingles[hits], group.any)]
                if len(own):
                    found |= group.leaks(shingles, own, similarity)
        return [dict(zip(("item", "similarity", "start_word", "window_words"), (n, *v))) for n, v in sorted(found.items())]


@cache
def item_index(texts: tuple[str, ...]) -> ItemIndex:
    return ItemIndex(texts)


def item_blocks(benchmark: DataFrame) -> list[DataFrame]:
    """The items in blocks of about half of ``ITEM_CHARACTERS`` characters, by a hash of their text."""
    total = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    count = 2 * total // ITEM_CHARACTERS + 1
    return [benchmark.where(F.pmod(F.xxhash64("text"), F.lit(count)) == i) for i in range(count)]


def leaks_column(text: Column, items: tuple[str, ...], similarity: float) -> Column:
    """The leaked items of a text, by their place in ``items``."""

    @F.arrow_udf(LEAKS)
    def leaks(texts: pa.Array) -> pa.Array:
        index = item_index(items)
        kind = pa.struct([("item", pa.int32()), ("similarity", pa.float64()), ("start_word", pa.int32()), ("window_words", pa.int32())])
        return pa.array([index.leaks(t.as_py() or "", similarity) for t in texts], pa.list_(kind))

    return leaks(text)


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One row per document and leaked item, with the most similar window."""
    found = None
    for block in item_blocks(benchmark.where(F.col("text").isNotNull())):
        items = sorted(block.select("item_id", "text").collect(), key=lambda r: (r.item_id is None, r.item_id, r.text))
        ids = F.array(*[F.lit(r.item_id) for r in items]).cast("array<long>")
        leaks = F.explode(leaks_column(F.col("text"), tuple(r.text for r in items), similarity))
        rows = docs.select("doc_id", leaks.alias("leak")).select(
            "doc_id", F.get(ids, F.col("leak.item")).alias("item_id"), "leak.similarity", "leak.start_word", "leak.window_words"
        )
        found = rows if found is None else found.union(rows)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that leak no item."""
    for block in item_blocks(benchmark.where(F.col("text").isNotNull())):
        items = tuple(sorted(r.text for r in block.select("text").distinct().collect()))
        docs = docs.where(F.size(leaks_column(F.col("text"), items, similarity)) == 0)
    return docs
