"""Quality scores from supervised subword embeddings.

A text is the bag of its words and of their character n-grams, hashed to
``SLOTS`` vectors. The vectors' average goes through a softmax layer; vectors
and layer are trained together by stochastic gradient descent on a bounded
sample of labelled documents. A word that repeats the one before it is hashed
as one common token, so runs of any word look alike.

Since averaging and the layer are linear, each slot's vector is reduced to
its share in the log-odds before scoring.

Defined results for odd rows: a null or empty text has an empty bag and gets
the score of the layer's bias; without labelled rows of both kinds every score
is the share of label 1.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlake.llm.labelled import labelled_texts, prior_shift

SLOTS = 1 << 15
GRAM_SIZES = (2, 3, 4)
REPEATED = "<again>"
WORDS_KEPT = 1_000_000
LONGEST_KEPT = 64
BLOCK = 1 << 16


def subwords(word: str) -> Iterator[list[int]]:
    """Slots of the word and of all its n-grams, for ``BLOCK`` bytes of it at a time."""
    marked = b"<" + word.encode("utf-8", "replace") + b">"
    yield [zlib.crc32(marked, 1) % SLOTS]
    for start in range(0, len(marked), BLOCK):
        for n in GRAM_SIZES:
            part = marked[start : start + BLOCK + n - 1]
            yield [zlib.crc32(part[i : i + n]) % SLOTS for i in range(len(part) - n + 1)]


def tokens(text: str) -> list[str]:
    words = text.split()
    return [REPEATED if a == b else b for a, b in zip(["", *words], words)]


def bag(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The slots of a text and their shares in it."""
    counts = np.zeros(SLOTS)
    found: dict[str, int] = {}
    for token in tokens(text):
        found[token] = found.get(token, 0) + 1
    for token, n in found.items():
        for slots in subwords(token):
            np.add.at(counts, np.array(slots, np.int64), n)
    slots = np.flatnonzero(counts)
    return slots.astype(np.int32), (counts[slots] / max(1.0, counts.sum())).astype(np.float32)


class WordShares(dict):
    """Each token's sum of log-odds and number of subwords, as real and imaginary part, to add both at once.

    Long tokens, such as paragraphs of a script without spaces, seldom come again and are not remembered.
    """

    def __init__(self, log_odds: np.ndarray):
        super().__init__()
        self.log_odds = log_odds.tolist()

    def __missing__(self, token: str) -> complex:
        share = 0j
        for slots in subwords(token):
            share += complex(sum([self.log_odds[s] for s in slots]), len(slots))
        if len(token) <= LONGEST_KEPT:
            self[token] = share
        return share


@dataclass
class QualityModel:
    log_odds: np.ndarray  # per slot
    bias: float

    def scorer(self) -> Callable[[str], float]:
        """Scores texts one after the other, remembering their words."""
        known = WordShares(self.log_odds)

        def score(text: str) -> float:
            if len(known) > WORDS_KEPT:
                known.clear()
            total = sum(map(known.__getitem__, tokens(text)), 0j)
            return float(1 / (1 + np.exp(-np.clip(total.real / max(1.0, total.imag) + self.bias, -30, 30))))

        return score


def descend(
    bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, dimensions: int, epochs: int, rate: float, seed: int = 7
) -> tuple[np.ndarray, float]:
    """Trains vectors and softmax layer; returns each slot's log-odds of label 1, and the bias."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (SLOTS, dimensions)).astype(np.float32) / dimensions
    layer, bias = np.zeros((dimensions, 2), np.float32), np.zeros(2, np.float32)
    steps, step = epochs * len(bags), 0
    for _ in range(epochs):
        for i in rng.permutation(len(bags)):
            slots, shares = bags[i]
            own = vectors[slots]
            mean = shares @ own
            output = mean @ layer + bias
            error = np.exp(output - output.max())
            error /= error.sum()
            error[int(labels[i])] -= 1
            now, step = rate * (1 - step / steps), step + 1
            vectors[slots] = own - now * shares[:, None] * (layer @ error)[None, :] * len(slots) ** 0.5
            layer -= now * np.outer(mean, error)
            bias -= now * error
    return (vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float64), float(bias[1] - bias[0])


def train(
    docs: DataFrame, labels: DataFrame, per_label: int = 1000, dimensions: int = 16, epochs: int = 12, rate: float = 0.5
) -> QualityModel:
    """Learns from about ``per_label`` documents of each label; their bags, of bounded size, reach the driver."""

    @F.arrow_udf("struct<slots: array<int>, shares: array<float>>")
    def bags(texts: pa.Array) -> pa.Array:
        found = [bag(t.as_py()) for t in texts]
        lists = [pa.array([f[i] for f in found], pa.list_(kind)) for i, kind in enumerate((pa.int32(), pa.float32()))]
        return pa.StructArray.from_arrays(lists, ["slots", "shares"])

    sample, counts = labelled_texts(docs, labels, "quality", per_label)
    rows = sample.select("doc_id", "quality", bags("text").alias("bag")).select("doc_id", "quality", "bag.*")
    rows = rows.toArrow().to_pandas().sort_values("doc_id")
    y = rows.quality.to_numpy(float)
    log_odds, bias = np.zeros(SLOTS), 0.0
    if 0 < y.sum() < len(y):
        log_odds, bias = descend(list(zip(rows.slots, rows.shares)), y, dimensions, epochs, rate)
    return QualityModel(log_odds, bias + prior_shift(counts, y))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``, the probability that the whole text is of good quality."""

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        one = model.scorer()
        for texts in batches:
            yield pa.array([one(t.as_py() or "") for t in texts], pa.float64())

    return docs.withColumn("score", scores("text"))
