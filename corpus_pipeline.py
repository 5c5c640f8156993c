"""Prepares a corpus for training: filters, deduplicates, decontaminates, cleans and packs documents.

Each stage takes (spark, docs, root) and returns a DataFrame; all but the last
return the columns of ``docs``. ``run`` stores what a stage returns and reads
it back for the next one, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from songlake.llm import decontamination, packing, quality_rules, secret_scan, simhash
from songlake.llm.queries import tokenizer_file
from songlake.sources.lake import held_setting, load_input, scratch_root


def drop_bad_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontamination.without_leaks(docs, load_input(spark, root, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, their secrets replaced."""
    return secret_scan.redact(docs, secret_scan.train(secret_scan.example_findings(spark)))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all documents, as pieces of training sequences."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", drop_bad_texts),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


# Texts can be long, so tasks hand few of them to Python at a time, and hold few bytes of them before writing.
TEXTS_TOGETHER = 1000
BYTES_HELD = 32 << 20


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the table ``documents``; returns the packed pieces, read from storage."""
    folder = scratch_root(spark, "corpus_pipeline")
    docs = load_input(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        with held_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_TOGETHER)):
            stage(spark, docs, root).write.option("parquet.block.size", BYTES_HELD).parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
