"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

An insert adds a document's count, a delete takes it back, and a revision does
both. As totals are sums, a batch of changes is reduced to one row per group
and stored under its batch id. Storing a batch again replaces it, so a job
that is run twice, or again after a failure, counts once.

Defined results for odd rows: a null or empty text has 0 tokens and still
counts as a document; null sources and languages are groups of their own;
groups whose documents are all gone have no total.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from songlake.llm.packing import word_tokenizer

GROUP = ["source", "lang", "tokenizer"]
DELTA = "source string, lang string, tokenizer string, documents long, tokens long"


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Tokens of a text, by a tokenizer file of a kind that drops white space."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        tokenizer = word_tokenizer(tokenizer_path)
        return pa.array([len(tokenizer.ids(t.as_py() or "")) for t in texts], pa.int64())

    return count(text)


def inserted(counts: DataFrame) -> DataFrame:
    """Changes that add documents; ``counts`` has the group's columns and ``tokens``."""
    return counts.select(*GROUP, "tokens", F.lit(1).alias("sign"))


def deleted(counts: DataFrame) -> DataFrame:
    """Changes that take documents back, with the counts they were added with."""
    return counts.select(*GROUP, "tokens", F.lit(-1).alias("sign"))


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that replace the counts, or the groups, of documents."""
    return deleted(before).union(inserted(after))


def commit(changes: DataFrame, root: str, batch: str) -> None:
    """Stores the sums of a batch of changes, in place of any earlier batch of that id."""
    if not re.fullmatch(r"[\w-]+", batch):
        raise ValueError("a batch id is made of letters, digits, _ and -")
    sign = F.col("sign").cast("long")
    sums = changes.groupBy(*GROUP).agg(F.sum(sign).alias("documents"), F.sum(sign * F.col("tokens")).alias("tokens"))
    sums.write.mode("overwrite").parquet(f"{root}/batch={batch}")


def totals(spark: SparkSession, root: str) -> DataFrame:
    """Documents and tokens per group over all batches."""
    rows = spark.read.schema(DELTA).parquet(root).groupBy(*GROUP)
    return rows.agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents <> 0")

