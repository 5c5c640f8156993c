"""Finds each language's strongest multi-word phrases by best-first branch and bound.

A phrase's score is its Dice coefficient: twice its occurrences over the sum of
its two parts' occurrences, at the cut that gives least. A phrase is left out
if a longer one holds it and has nearly as many occurrences.

Phrases grow word by word. An extension is no more frequent than what it
extends, so the count of a phrase bounds the score of everything that starts or
ends with it. The frontier holds the phrases whose bound reaches a floor, and
only their extensions are counted. The floor starts at the score of one of the
best word pairs and falls, per language, until the wanted number of phrases
above it survive. Then no phrase below the floor can enter the result, ties
included.

Texts are stored once as 64-bit word codes, which each pass reads. A pass drops
most extensions outside the frontier by a filter of fixed size before the
shuffle; counts are exact.

Defined results for odd rows: a null text has no words; a null language is
``und``. Repeated rows count as often as they occur. Extra columns are ignored,
and a table without frequent phrases gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from songlake.llm.words import WordCodes, key_filter, may_contain, sequence_codes
from songlake.sources.lake import scratch_root

LONGEST = 4
SCALE = 2_000_000
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
CODES_AT_ONCE = 1 << 18
MOST_LANGUAGES = 16
FIRST_DEPTH, DEEPER = 4, 8
_TO_POINTS = bytes.maketrans(PIECE_ENDS, b"." * len(PIECE_ENDS))


def split_words(text: bytes | None) -> list[bytes]:
    """A text's words, A-Z lower-cased, with a point wherever a piece of text ends."""
    return [*(text or b"").lower().translate(_TO_POINTS).replace(b".", b" . ").split(), b"."]


class _LanguageCodes(WordCodes):
    """Codes of one language's words, 0 for the end of a piece; notes the words it meets anew."""

    def __init__(self, lang: str):
        super().__init__(xxhash.xxh64_intdigest(lang))
        self.lang, self.new = lang, []

    def __missing__(self, word: bytes) -> int:
        if word == b".":
            return 0
        code = super().__missing__(word)
        self.new.append((self.lang, code, word.decode()))
        return code


def _store_codes(docs: DataFrame, path: str) -> None:
    """Stores each text as word codes (``part`` is texts), and each code with its word (``part`` is words)."""
    names = ["lang", "codes", "word", "part"]

    def encode(batches):
        known: dict[str, _LanguageCodes] = {}
        for batch in batches:
            langs, found, length = [], [], 0
            for lang, text in zip(batch["lang"], batch["text"].cast(pa.large_string()).cast(pa.large_binary())):
                lang = lang.as_py()
                if len(known) >= MOST_LANGUAGES and lang not in known:
                    yield from words(known)
                    known.clear()
                langs.append(lang)
                found.append(known.setdefault(lang, _LanguageCodes(lang)).encode(split_words(text.as_py())).view(np.int64))
                length += len(found[-1])
                if length >= CODES_AT_ONCE:
                    yield texts(langs, found)
                    yield from words(known)
                    langs, found, length = [], [], 0
            if found:
                yield texts(langs, found)
                yield from words(known)

    def texts(langs, found):
        ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
        lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(found)))
        return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), lists, pa.nulls(len(found), pa.string()), pa.array(["texts"] * len(found), pa.string())], names)

    def words(known):
        for codes in known.values():
            if codes.new:
                langs, numbers, texts = zip(*codes.new)
                codes.new = []
                one_each = pa.ListArray.from_arrays(pa.array(range(len(numbers) + 1), pa.int32()), pa.array(np.array(numbers, np.uint64).view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), one_each, pa.array(texts, pa.string()), pa.array(["words"] * len(texts), pa.string())], names)

    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    rows.mapInArrow(encode, "lang string, codes array<long>, word string, part string").write.parquet(path)


def _phrase_counts(texts: DataFrame, size: int, least: int, known: np.ndarray | None = None, starts=None, ends=None) -> DataFrame:
    """``phrase`` (word codes) and ``f`` of all phrases of ``size`` words with at least ``least`` occurrences.

    ``known`` filters their parts of at most two words, which must be frequent. With ``starts`` and ``ends``, only
    phrases whose first words pass the one or whose last words pass the other are counted.
    """
    names = [f"w{i}" for i in range(size)]

    def count(batches):
        for batch in batches:
            codes = batch["codes"].flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            for start in range(0, len(codes), CODES_AT_ONCE):
                yield block(codes[start : start + CODES_AT_ONCE + size - 1])

    def block(codes):
        n = max(len(codes) - size + 1, 0)
        keep = np.ones(n, bool)
        for i in range(size):
            keep &= codes[i : i + n] != 0
        if known is not None:
            part = min(size - 1, 2)
            frequent = may_contain(known, sequence_codes(codes, part))
            for i in range(size - part + 1):
                keep &= frequent[i : i + n]
        if starts is not None:
            shorter = sequence_codes(codes, size - 1)
            keep &= may_contain(starts, shorter[:n]) | may_contain(ends, shorter[1 : n + 1])
        at = np.flatnonzero(keep)
        _, first, counts = np.unique(sequence_codes(codes, size)[at], return_index=True, return_counts=True)
        at = at[first]
        return pa.RecordBatch.from_arrays([*(pa.array(codes[at + i].view(np.int64)) for i in range(size)), pa.array(counts)], [*names, "n"])

    counts = texts.select("codes").mapInArrow(count, ", ".join(f"{n} long" for n in [*names, "n"]))
    frequent = counts.groupBy(*names).agg(F.sum("n").alias("f")).where(F.col("f") >= least)
    return frequent.select(F.array(*names).alias("phrase"), "f")


def _filter_of(phrases: DataFrame) -> np.ndarray:
    """A filter over the codes of whole phrases."""

    @F.arrow_udf("long")
    def code(lists: pa.Array) -> pa.Array:
        found = [sequence_codes(p.values.to_numpy(zero_copy_only=False).view(np.uint64), len(p)) for p in lists]
        return pa.array(np.concatenate([np.empty(0, np.uint64), *found]).view(np.int64))

    return key_filter(phrases.select(code("phrase").alias("key")), "key")


def _score(whole: str, parts: str) -> Column:
    """Scaled Dice coefficient, rounded down; exact for all counts."""
    return F.expr(f"CAST({whole} AS DECIMAL(20,0)) * {SCALE} DIV CAST({parts} AS DECIMAL(21,0))")


def _with_words(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Adds the language and the counts of the first and last word."""
    first = words.select(F.col("code").alias("c0"), "lang", F.col("f").alias("f_first"))
    last = words.select(F.col("code").alias("c1"), F.col("f").alias("f_last"))
    ends = phrases.withColumn("c0", F.col("phrase")[0]).withColumn("c1", F.element_at("phrase", -1))
    return ends.join(first, "c0").join(last, "c1").drop("c0", "c1")


def _frontier(phrases: DataFrame, words: DataFrame, floors: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Filters over the phrases that something at or above the floor can start with, or end with."""
    bounded = _with_words(phrases, words).join(floors, "lang")
    return tuple(_filter_of(bounded.where(_score("f", f"({end} + f)") >= F.col("floor"))) for end in ("f_first", "f_last"))


def _scored(counted: DataFrame) -> DataFrame:
    """Every phrase's lowest-scoring cut: ``a``, ``l``, ``r`` and ``score``; phrases with an uncounted part, which lie below the floor, are left out."""
    cut = F.posexplode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("i", "k")
    cuts = counted.where(F.size("phrase") > 1).select("phrase", F.col("f").alias("a"), cut)
    cuts = cuts.withColumn("first", F.expr("slice(phrase, 1, k)")).withColumn("rest", F.expr("slice(phrase, k + 1, size(phrase) - k)"))
    part = cuts.join(counted.toDF("first", "l"), "first", "left").join(counted.toDF("rest", "r"), "rest", "left")
    best = F.min(F.struct(_score("a", "(l + r)").alias("score"), "k", "l", "r")).alias("best")
    scored = part.groupBy("phrase", "a").agg(best, F.bool_or(F.expr("l IS NULL OR r IS NULL")).alias("unknown"))
    return scored.where("NOT unknown").select("phrase", "a", "best.l", "best.r", "best.score")


def _covered(counted: DataFrame, percent: int) -> DataFrame:
    """Phrases that a phrase one word longer covers. If any longer one does, so does the part of it that is one word longer."""
    longer = counted.where(F.size("phrase") > 2)
    halves = F.array(F.expr("slice(phrase, 1, size(phrase) - 1)"), F.expr("slice(phrase, 2, size(phrase) - 1)"))
    inside = longer.select(F.explode(halves).alias("phrase"), F.col("f").alias("longer"))
    most = inside.groupBy("phrase").agg(F.max("longer").alias("longer"))
    share = f"CAST(longer AS DECIMAL(20,0)) * 100 >= CAST(f AS DECIMAL(20,0)) * {int(percent)}"
    return counted.join(most, "phrase").where(share).select("phrase")


def top_phrases(docs: DataFrame, limit: int = 2000, least: int = 30, covered: int = 80) -> DataFrame:
    """The first ``limit`` phrases of two to four words per language.

    Columns: lang, rank, phrase, a (occurrences), l and r (those of its parts at the cut), n (the language's words) and score, in
    millionths. Only phrases with ``least`` occurrences count. One is left out if a longer one has ``covered`` % of its occurrences.
    """
    spark, folder = docs.sparkSession, scratch_root(docs.sparkSession, "collocations")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    _store_codes(docs, f"{folder}/codes")
    codes = spark.read.parquet(f"{folder}/codes")
    texts, vocabulary = codes.where("part = 'texts'"), codes.where("part = 'words'").select(F.col("codes")[0].alias("code"), "lang", "word")
    totals = texts.groupBy("lang").agg(F.sum(F.size(F.array_remove("codes", F.lit(0)))).alias("n"))
    single = stored(_phrase_counts(texts, 1, least), "words")
    named = single.select(F.col("phrase")[0].alias("code"), "f").join(vocabulary, "code")
    words = stored(named.groupBy("code", "f").agg(F.first("lang").alias("lang"), F.first("word").alias("word")), "named_words")
    pairs = stored(_phrase_counts(texts, 2, least, _filter_of(single)), "pairs")
    frequent, ranked = _filter_of(pairs), _with_words(pairs, words).withColumn("score", _score("f", "(f_first + f_last)"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"))
    open_langs, results, depth = totals.select("lang"), [], FIRST_DEPTH * limit
    while True:
        # The score at this depth of the best pairs, or 0 in languages with fewer.
        at_depth = ranked.withColumn("place", F.row_number().over(order)).where(F.col("place") <= depth)
        reached = at_depth.groupBy("lang").agg(F.min("score").alias("low"), F.count("*").alias("pairs"))
        floor = F.when(F.col("pairs") == depth, F.col("low")).otherwise(F.lit(0)).alias("floor")
        turn = str(len(results))
        floors = stored(reached.join(open_langs, "lang").select("lang", floor), f"floors_{turn}")
        counted, longest = single.union(pairs), pairs
        for size in range(3, LONGEST + 1):
            longest = stored(_phrase_counts(texts, size, least, frequent, *_frontier(longest, words, floors)), f"phrases_{turn}_{size}")
            counted = counted.union(longest)
        alive = _scored(counted).join(_covered(counted, covered), "phrase", "left_anti")
        above = alive.withColumn("code", F.col("phrase")[0]).join(words.select("code", "lang"), "code").join(floors, "lang").where("score >= floor")
        survivors = stored(above.drop("code"), f"survivors_{turn}")
        settled = survivors.groupBy("lang").agg(F.count("*").alias("found")).join(floors, "lang", "right").where((F.col("found") >= limit) | (F.col("floor") == 0))
        settled = stored(settled.select("lang"), f"settled_{turn}")
        results.append(survivors.join(settled, "lang", "left_semi"))
        open_langs = stored(floors.select("lang").join(settled, "lang", "left_anti"), f"open_{turn}")
        if not open_langs.head(1):
            break
        depth *= DEEPER
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    spelled = found.select("*", F.posexplode("phrase").alias("place", "code")).join(words.select("code", "word"), "code")
    text = F.concat_ws(" ", F.transform(F.sort_array(F.collect_list(F.struct("place", "word"))), lambda w: w["word"])).alias("text")
    phrases = spelled.groupBy("lang", "phrase", "a", "l", "r", "score").agg(text).drop("phrase").withColumnRenamed("text", "phrase")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    top = phrases.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= limit)
    return top.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
