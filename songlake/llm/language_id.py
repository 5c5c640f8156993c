"""Language identification with a blended-spectrum string kernel.

The kernel of two texts is the number of character n-grams, of one to four
characters, that both contain, divided by the geometric mean of their own
numbers. N-grams are hashed to ``GRAM_SLOTS`` slots. A bounded sample of
texts with a known language trains the model: some of them are Nyström
landmarks, texts are described by their kernels with the landmarks, and one
ridge regression per language separates it from the rest. As the landmarks'
n-gram vectors and the regression weights combine to one matrix, scoring is a
product of a batch of n-gram vectors with that matrix.

Every language with a labelled text is learned. The model takes 256 KB per
language, and training twice as much again for its landmarks.

Defined results for odd rows: a text that is null or has no letter is ``und``
with score 0, and so is every text when there is nothing to learn from. Between
equal outputs the first language by name wins. Repeated rows are predicted
alike. Columns of the input named ``lang_pred`` or ``score`` are replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlake.llm.labelled import even_sample

GRAM_SLOTS = 1 << 16
LONGEST_GRAM = 4
CHARACTERS_AT_ONCE = 1 << 20
TEXTS_AT_ONCE = 64
UNKNOWN = "und"


def gram_presence(text: str) -> np.ndarray:
    """Which slots hold an n-gram of the lower-cased text."""
    present = np.zeros(GRAM_SLOTS, bool)
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    for start in range(0, len(codes), CHARACTERS_AT_ONCE):
        part = codes[start : start + CHARACTERS_AT_ONCE + LONGEST_GRAM - 1]
        gram = np.zeros(len(part) + 1, np.uint64)
        for n in range(min(LONGEST_GRAM, len(part))):
            gram = (gram[:-1] + part[n:] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            gram ^= gram >> np.uint64(29)
            present[(gram * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(48)] = True
    return present


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # slots by languages

    def outputs(self, present: np.ndarray) -> np.ndarray:
        """Regression output per text and language: near 1 for the text's own, near -1 for others."""
        return (present @ self.weights) / np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))


def unit_vectors(packed: list[bytes]) -> np.ndarray:
    """N-gram vectors of length 1, from the bits of ``gram_presence``."""
    present = np.unpackbits(np.frombuffer(b"".join(packed), np.uint8).reshape(len(packed), -1), axis=1)
    return present / np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1)).astype(np.float32)


def fit(packed: list[bytes], languages: list[str], landmarks: int, ridge: float) -> LanguageModel:
    """Solves the ridge regressions; n-gram vectors are unpacked for a batch of texts at a time."""
    seen: dict[str, int] = {}
    turns = [seen.update({v: seen.get(v, 0) + 1}) or seen[v] for v in languages]
    order = np.argsort(turns, kind="stable")  # so that the landmarks have as many of each language
    marks = unit_vectors([packed[i] for i in order[:landmarks]])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    keep = values > 1e-6 * values.max()
    to_features = vectors[:, keep] / np.sqrt(values[keep])
    batches = range(0, len(packed), TEXTS_AT_ONCE)
    features = np.concatenate([unit_vectors(packed[i : i + TEXTS_AT_ONCE]) @ marks.T for i in batches]) @ to_features
    names = sorted(seen)
    target = np.where(np.array(languages)[:, None] == np.array(names)[None, :], 1.0, -1.0)
    w = np.linalg.solve(features.T @ features + ridge * np.eye(features.shape[1]), features.T @ target)
    return LanguageModel(names, marks.T @ (to_features @ w).astype(np.float32))


def train(
    docs: DataFrame, per_language: int = 400, landmarks: int = 256, ridge: float = 0.1, most_texts: int = 16_384
) -> LanguageModel:
    """Learns from about ``per_language`` texts of each value of ``lang``; each reaches the driver as 8 KB of bits.

    Where many languages would have more than ``most_texts`` together, each
    has fewer, but eight at least. Every language has two landmarks or more.
    """

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([np.packbits(gram_presence(t.as_py())).tobytes() for t in texts], pa.binary())

    known = docs.where(F.col("text").rlike(r"\p{L}"))
    sample, _ = even_sample(known.select("doc_id", "text", "lang"), "lang", per_language, most_texts)
    rows = sample.select("doc_id", "lang", packed("text").alias("grams")).toArrow().to_pandas().sort_values(["doc_id", "grams"])
    if rows.empty:
        return LanguageModel([], np.zeros((GRAM_SLOTS, 0), np.float32))
    return fit(rows.grams.tolist(), rows.lang.tolist(), max(landmarks, 2 * rows.lang.nunique()), ridge)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and its ``score`` from 0 to 1, from the whole text alone."""

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predicted(texts: pa.Array) -> pa.Array:
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        found = [i for i, t in enumerate(texts) if model.languages and t.is_valid and any(map(str.isalpha, t.as_py()))]
        for start in range(0, len(found), TEXTS_AT_ONCE):
            part = found[start : start + TEXTS_AT_ONCE]
            outputs = model.outputs(np.stack([gram_presence(texts[i].as_py()) for i in part]).astype(np.float32))
            best = outputs.argmax(axis=1)
            for i, b, output in zip(part, best, outputs.max(axis=1)):
                names[i], scores[i] = model.languages[b], min(1.0, max(0.0, (1.0 + float(output)) / 2))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang_pred", "score"])

    others = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*others, predicted("text").alias("_found")).select(*others, "_found.*")
