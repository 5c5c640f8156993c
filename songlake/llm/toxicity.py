"""Toxicity scores from how well two zstandard dictionaries compress a text's words.

One dictionary holds words of ordinary text. The other has these too, behind
the words that are typical of toxic text. Each word of a document is a window
that is compressed with either dictionary; it counts as toxic by the bytes
that the toxic dictionary saves, which also finds words that only resemble
those it holds. A logistic curve, fitted on the labelled sample, turns the
numbers of such windows into a probability.

A word is typical of toxic text by the number of different words it follows
there and elsewhere, not by its occurrences, so text that is copied from
document to document counts once.

Defined results for odd rows: a null or empty text has no windows and gets
the score of a text without toxic ones; without labelled rows of both kinds
every score is the share of label 1.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlake.llm.labelled import fit_logistic, labelled_texts, prior_shift

WORD = re.compile(r"[^\W\d_]+")
ORDINARY_BYTES, TOXIC_BYTES = 60_000, 30_000
WORDS_KEPT = 500_000
LONGEST_WORD = 200
# A match of this text before and after each word keeps the block compressible, however short the word.
FRAME = b" ~a frame that both dictionaries hold, put around every window~"
# Put before every word of a dictionary or window. A word that lies inside a longer one costs a second match, so
# the toxic dictionary saves bytes on whole words and beginnings only.
WORD_START = b"\x01\x02\x03 "
SETTINGS = {"strategy": 5, "min_match": 4, "window_log": 17, "hash_log": 17, "chain_log": 17, "search_log": 4}


def windows(text: str) -> list[str]:
    """The words of a text; of runs of over ``LONGEST_WORD`` letters, overlapping parts of that length."""
    words = WORD.findall(text.lower())
    if max(map(len, words), default=0) <= LONGEST_WORD:
        return words
    half = LONGEST_WORD // 2
    return [w[i : i + LONGEST_WORD] for w in words for i in range(0, max(1, len(w) - half), half)]


class WindowGains:
    """Bytes that the toxic dictionary saves on each word against the ordinary one, remembered per word."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self.compressors = [self._compressor(ordinary + FRAME), self._compressor(toxic + ordinary + FRAME)]
        self.known: dict[str, int] = {}

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        settings = zstandard.ZstdCompressionParameters(write_content_size=0, write_dict_id=0, **SETTINGS)
        content = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        return zstandard.ZstdCompressor(compression_params=settings, dict_data=content)

    def _gain(self, word: str) -> int:
        window = FRAME + WORD_START + word.encode("utf-8", "replace") + WORD_START + FRAME[:20]
        ordinary, toxic = (len(c.compress(window)) for c in self.compressors)
        return ordinary - toxic

    def counts(self, text: str) -> tuple[int, int, int, int]:
        """Windows that save at least one, two and three bytes, and all windows."""
        words = windows(text)
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        for word in set(words).difference(self.known):
            self.known[word] = self._gain(word)
        gains = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        return int((gains >= 1).sum()), int((gains >= 2).sum()), int((gains >= 3).sum()), len(words)


@cache
def window_gains(ordinary: bytes, toxic: bytes) -> WindowGains:
    return WindowGains(ordinary, toxic)


@dataclass
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    weights: np.ndarray

    def counts(self, texts: pa.Array) -> np.ndarray:
        gains = window_gains(self.ordinary, self.toxic)
        return np.array([gains.counts(t.as_py() or "") for t in texts], float).reshape(len(texts), 4)

    def scores(self, counts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(np.log1p(counts) @ self.weights[:-1] + self.weights[-1], -30, 30)))


def typical_words(sample: DataFrame, least_share: float = 0.01, least_lift: float = 8.0) -> tuple[bytes, bytes]:
    """Words of ordinary text, and words typical of toxic text, most typical last, as dictionary contents."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))
    listed = sample.select("toxic", words.alias("word")).select("toxic", F.concat(F.array(F.lit("")), "word").alias("before"), "word")
    pairs = listed.select("toxic", F.explode(F.arrays_zip("before", "word")).alias("pair"))
    seen = pairs.select("toxic", "pair.before", "pair.word").distinct()
    seen = seen.where(F.col("word").isNotNull() & (F.length("word") <= LONGEST_WORD))
    per_word = seen.groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("t"), F.count_if(F.col("toxic") == 0).alias("o"))
    per_word = per_word.where("t + o >= 3")
    docs = dict(sample.groupBy("toxic").count().collect())
    pairs_of = dict(seen.groupBy("toxic").count().collect())
    usual = (F.col("o") + 1) * (pairs_of.get(1, 0) / max(1, pairs_of.get(0, 0)))
    typical = (F.col("t") >= max(3.0, least_share * docs.get(1, 0))) & (F.col("t") > least_lift * usual)

    def content(found: DataFrame, by: str, size: int) -> bytes:
        top = found.orderBy(F.desc(by), "word").limit(size // 4).select("word").collect()
        return b"".join(WORD_START + r.word.encode("utf-8", "replace") for r in reversed(top))[-size:] + WORD_START

    return content(per_word.where(~typical & (F.col("o") > 0)), "o", ORDINARY_BYTES), content(per_word.where(typical), "t", TOXIC_BYTES)


def train(docs: DataFrame, labels: DataFrame, per_label: int = 3000) -> ToxicityModel:
    """Learns from about ``per_label`` documents of each label; only word lists and counts reach the driver."""
    sample, counts = labelled_texts(docs, labels, "toxic", per_label)
    ordinary, toxic = typical_words(sample)
    model = ToxicityModel(ordinary, toxic, np.zeros(5))

    @F.arrow_udf("array<double>")
    def window_counts(texts: pa.Array) -> pa.Array:
        return pa.array(model.counts(texts).tolist(), pa.list_(pa.float64()))

    rows = sample.select("doc_id", "toxic", window_counts("text").alias("counts")).toArrow().to_pandas().sort_values("doc_id")
    y = rows.toxic.to_numpy(float)
    if 0 < y.sum() < len(y):
        model.weights = fit_logistic(np.log1p(np.array(rows.counts.tolist())), y)
    model.weights[-1] += prior_shift(counts, y)
    return model


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``, the probability that the whole text is toxic."""

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(model.counts(texts)))

    return docs.withColumn("score", scores("text"))
