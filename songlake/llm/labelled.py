"""Samples of labelled documents for models, and the logistic curve that turns statistics into scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICES = 1 << 20


def even_sample(rows: DataFrame, label: str, size: int, most: int | None = None) -> tuple[DataFrame, dict]:
    """About ``size`` rows of each value of ``label``, or all if there are fewer, with the values' row counts.

    With ``most``, values get fewer rows each where they would have more than
    that together, but eight at least. A row is drawn by a hash of its
    ``doc_id``, so the sample is the same however the table is partitioned.
    Rows without an id or label are not drawn.
    """
    rows = rows.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().orderBy(label).collect()}
    if not counts:
        return rows.limit(0), counts
    if most:
        size = min(size, max(8, most // len(counts)))
    shares = [int(np.ceil(SLICES * min(1.0, size / count))) for count in counts.values()]
    share_of: Column = F.map_from_arrays(F.lit(list(counts)), F.lit(shares))
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)) < share_of[F.col(label)]), counts


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, size: int) -> tuple[DataFrame, dict]:
    """``doc_id``, ``text`` and ``label`` of about ``size`` labelled documents per value.

    An id with several labels takes the greatest. Only the sample, whose size
    is bounded, is broadcast to the documents.
    """
    one = labels.groupBy("doc_id").agg(F.max(label).alias(label))
    drawn, counts = even_sample(one, label, size)
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull())
    return texts.join(F.broadcast(drawn), "doc_id"), counts


def prior_shift(counts: dict, seen: np.ndarray) -> float:
    """What to add to log-odds learned on labels ``seen`` to match the counts of labels 0 and 1 in the table."""
    ones = seen.sum()
    return float(np.log(counts.get(1, 0) + 1) - np.log(counts.get(0, 0) + 1) - np.log(ones + 1) + np.log(len(seen) - ones + 1))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 30) -> np.ndarray:
    """Weights and, last, the intercept of a logistic regression, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w, penalty = np.zeros(x.shape[1]), np.diag([*[ridge] * (x.shape[1] - 1), 1e-3])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (p - y) + penalty @ w)
    return w
