"""Near-duplicate documents by SimHash fingerprints, matched through covering-code anchors.

A document's fingerprint has a bit set where more than half of its shingles'
64-bit hashes have it. Two fingerprints are linked when they differ in at most
``max_distance`` bits; documents reachable over links form a group.

Links are found without comparing all pairs. The anchors are the words of a
covering code: two perfect binary Golay codes, laid over bits 0-22 and 23-45
of the fingerprint. Every fingerprint lies within 3 bits of exactly one anchor
word per block, its home anchor. A fingerprint is also copied to every anchor
that a fingerprint within ``max_distance`` bits could call home, that is every
anchor within the covering radius plus the threshold, so linked fingerprints
always meet at a home anchor, where their whole distance is checked.

Defined results for odd rows: a null, empty or blank text has fingerprint
zero, which is linked like any other; a null ``doc_id`` never names a group
unless all its documents lack an id; repeated ids are one document in
``one_per_group``. Extra columns of the input are ignored.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlake.llm.components import connected_components
from songlake.sources.lake import scratch_root

HASH_SEED = 42
BLOCK_BITS = 23
COVERING_RADIUS = 3
# Generator polynomial of the binary Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GOLAY_POLYNOMIAL = 0b101011100011
HASHES_AT_ONCE = 1 << 16


def text_fingerprint(text: bytes | None, shingle: int) -> int:
    """Fingerprint of a UTF-8 text: A-Z lower-cased, words split at ASCII white space."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        grams, n = iter([b" ".join(words)]), 1
    else:
        n = len(words) - shingle + 1
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    ones = np.zeros(64, np.int64)
    for done in range(0, n, HASHES_AT_ONCE):
        size = min(HASHES_AT_ONCE, n - done)
        hashes = np.fromiter((xxhash.xxh64_intdigest(next(grams), HASH_SEED) for _ in range(size)), "<u8", size)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprint_column(text, shingle: int):
    """The fingerprint of a text column as a signed 64-bit integer."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        prints = (text_fingerprint(t.as_py(), shingle) for t in texts.cast(pa.large_string()).cast(pa.large_binary()))
        return pa.array(np.fromiter(prints, np.uint64, len(texts)).view(np.int64))

    return fingerprints(text)


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words modulo the generator polynomial; anchors have remainder 0."""
    rest = words.copy()
    for bit in range(BLOCK_BITS - 1, 10, -1):
        rest ^= np.where(rest >> bit & 1, GOLAY_POLYNOMIAL << (bit - 11), 0)
    return rest


@cache
def _nearby_anchors(max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Per remainder, the differences to all anchors in reach, nearest first.

    The second array has how far each lies beyond the covering radius, in bits.
    """
    reach = COVERING_RADIUS + max_distance
    words = np.arange(1 << BLOCK_BITS, dtype=np.int64)
    words = words[np.bitwise_count(words) <= reach]
    rest, weight = _syndromes(words), np.bitwise_count(words).astype(np.int64)
    order = np.lexsort((words, weight, rest))
    words, rest, weight = words[order], rest[order], weight[order]
    first = np.searchsorted(rest, np.arange(1 << 11))
    rank = np.arange(len(words)) - first[rest]
    shape = (1 << 11, int(rank.max()) + 1)
    steps, beyond = np.zeros(shape, np.int64), np.full(shape, reach + 1, np.int64)
    steps[rest, rank], beyond[rest, rank] = words, np.maximum(weight - COVERING_RADIUS, 0)
    return steps, beyond


def anchors_of(prints: np.ndarray, max_distance: int) -> list[np.ndarray]:
    """Anchors that each fingerprint is compared at; the first is its home anchor."""
    steps, beyond = _nearby_anchors(max_distance)
    mask = (1 << BLOCK_BITS) - 1
    low, high = prints & mask, prints >> BLOCK_BITS & mask
    low_rest, high_rest = _syndromes(low), _syndromes(high)
    out = []
    for a, b, i, j in zip(low, high, low_rest, high_rest):
        near = beyond[i][:, None] + beyond[j][None, :] <= max_distance
        out.append(((a ^ steps[i])[:, None] | (b ^ steps[j])[None, :] << BLOCK_BITS)[near])
    return out


def close_pairs(prints: DataFrame, max_distance: int) -> DataFrame:
    """Pairs (a, b), a < b, of the distinct fingerprints in ``fp`` that differ in at most ``max_distance`` bits."""

    @F.arrow_udf("array<long>")
    def anchors(fp: pa.Array) -> pa.Array:
        found = anchors_of(fp.to_numpy(zero_copy_only=False), max_distance)
        ends = np.cumsum([0, *map(len, found)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*found, np.empty(0, np.int64)])))

    at = prints.select("fp", anchors("fp").alias("anchors"))
    homes = at.select(F.col("fp").alias("a"), F.col("anchors")[0].alias("anchor"))
    copies = at.select(F.col("fp").alias("b"), F.explode("anchors").alias("anchor"))
    close = F.expr(f"a < b AND bit_count(a ^ b) <= {int(max_distance)}")
    # The planner takes an exploded table for as small as its source, so a broadcast is ruled out.
    return homes.join(copies.hint("merge"), "anchor").where(close).select("a", "b")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """Each row's ``doc_id``, ``fp`` and ``component_id``, the smallest id in its group."""
    spark = docs.sparkSession
    folder = scratch_root(spark, "simhash")
    docs.select("doc_id", fingerprint_column(F.col("text"), shingle).alias("fp")).write.parquet(f"{folder}/prints")
    prints = spark.read.parquet(f"{folder}/prints")
    prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    close_pairs(distinct, max_distance).write.parquet(f"{folder}/pairs")
    roots = connected_components(spark.read.parquet(f"{folder}/pairs"), f"{folder}/components")
    rooted = distinct.join(roots, distinct.fp == roots.node, "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fp", "component_id")
    return prints.join(groups, "fp").select("doc_id", "fp", "component_id")


def one_per_group(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """The rows of ``docs`` whose document has the smallest id of its group; rows without an id stay."""
    kept = near_duplicates(docs, shingle, max_distance).select(F.col("component_id").alias("doc_id")).distinct()
    known = docs.join(kept, "doc_id", "left_semi")
    return known.unionByName(docs.where(F.col("doc_id").isNull())).select(*docs.columns)
