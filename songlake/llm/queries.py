"""Corpus jobs over the tables ``documents``, ``labels``, ``benchmark`` and ``pages`` under a data root.

Each function takes (spark, root) and returns the whole result of one operator
as a table of ids and digests. Tokenizer files are found in the folder that
the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from songlake.llm import (
    collocations, decontamination, language_id, merkle, ngram_join, packing, quality_model, quality_rules, secret_scan, simhash,
    token_rollup, toxicity, warc,
)
from songlake.sources.lake import load_input, scratch_root

TOKENIZER = "word_bpe_49k.json"


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def fold(folds: int, number: int) -> Column:
    """Whether a document is in a fold, by the CRC-32 of its id as text; documents without an id are in none."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == number, F.lit(False))


def quality_rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules per document."""
    return quality_rules.judge(load_input(spark, root, "documents"), ["doc_id"]).select("row.doc_id", "verdict.*")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The pieces of documents in sequences of 4096 tokens, with a checksum of their token ids."""
    pieces = packing.pack_documents(load_input(spark, root, "documents"), tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Token totals after three batches: all documents in, copies of a text out, symbols cut from the rest."""
    docs, folder = load_input(spark, root, "documents"), scratch_root(spark, "token_totals")
    cleaned = F.regexp_replace("text", r"[#*$%&|<>]{2,}", "")
    counted = docs.select(
        "doc_id", "source", "lang", F.lit(TOKENIZER).alias("tokenizer"), F.xxhash64("text").alias("text_key"),
        token_rollup.token_count(F.col("text"), tokenizer_file()).alias("tokens"),
        F.when(F.col("text") != cleaned, cleaned).alias("cleaned"),
    )
    # A text that cleaning leaves as it is keeps its count.
    counted = counted.withColumn("cleaned_tokens", token_rollup.token_count(F.col("cleaned"), tokenizer_file()))
    counted = counted.withColumn("cleaned_tokens", F.when(F.col("cleaned").isNull(), F.col("tokens")).otherwise(F.col("cleaned_tokens")))
    counted.drop("cleaned").write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    firsts = counts.groupBy("text_key").agg(F.min("doc_id").alias("first_id"))
    judged = counts.join(firsts, "text_key").withColumn("copy", F.coalesce(F.col("doc_id") > F.col("first_id"), F.lit(False)))
    changed = judged.where(~F.col("copy") & (F.col("tokens") != F.col("cleaned_tokens")))
    totals = f"{folder}/totals"
    token_rollup.commit(token_rollup.inserted(counts), totals, "delivery")
    token_rollup.commit(token_rollup.deleted(judged.where("copy")), totals, "copies")
    after = changed.withColumn("tokens", F.col("cleaned_tokens"))
    token_rollup.commit(token_rollup.revised(changed, after), totals, "cleaning")
    return token_rollup.totals(spark, totals)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents, with the most similar window."""
    return decontamination.find_leaks(load_input(spark, root, "documents"), load_input(spark, root, "benchmark"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint and the smallest id of its group of near duplicates."""
    groups = simhash.near_duplicates(load_input(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language per document, learned from three of four folds."""
    docs = load_input(spark, root, "documents")
    model = language_id.train(docs.where(~fold(4, 2)))
    return language_id.identify(docs.select("doc_id", fold(4, 2).alias("held_out"), "text"), model).drop("text")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity per document, learned from two of three folds."""
    docs = load_input(spark, root, "documents")
    model = toxicity.train(docs, load_input(spark, root, "labels").where(~fold(3, 1)))
    scored = toxicity.score(docs.select("doc_id", fold(3, 1).alias("held_out"), "text"), model).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Every string in documents that looks like a secret, as a hash with its length, and whether it is one."""
    model = secret_scan.train(secret_scan.example_findings(spark))
    found = secret_scan.scan(load_input(spark, root, "documents"), model)
    value = [F.sha2("value", 256).alias("value_sha256"), F.length("value").alias("value_length")]
    return found.select("doc_id", "path", "place", *value, "probability", "is_secret")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Writes all pages to WARC archives and returns what reading them gives."""
    folder = scratch_root(spark, "archived_pages")
    warc.write_archives(load_input(spark, root, "pages"), folder)
    found = warc.read_archives(spark, folder, payloads=False)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality per document, learned from four of five folds."""
    docs = load_input(spark, root, "documents")
    model = quality_model.train(docs, load_input(spark, root, "labels").where(~fold(5, 0)))
    scored = quality_model.score(docs.select("doc_id", fold(5, 0).alias("held_out"), "text"), model).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's number of 4-word n-grams and the smallest id that it reaches over similarities of 85 %."""
    return ngram_join.similar_groups(load_input(spark, root, "documents"), size=4, percent=85)


def verified_manifest(spark: SparkSession, root: str) -> DataFrame:
    """A Merkle manifest of all documents, and whether each proof holds after one in seven documents was changed."""
    docs = load_input(spark, root, "documents")
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    other = merkle.row_digest([F.col(c) + 1 if c == "n_chars" else F.col(c) for c in fields])
    leaves = docs.select("doc_id", "lang", merkle.row_digest([F.col(c) for c in fields]).alias("leaf"), F.when(changed, other).alias("changed"))
    proved = merkle.manifest(leaves, "lang", "doc_id", "leaf")
    folded = merkle.folded_root(F.coalesce("row.changed", "row.leaf"), F.col("steps"))
    found = proved.select("row.doc_id", "row.leaf", "subroot", "root", merkle.proof_digest(F.col("steps")).alias("proof_sha256"), folded.alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def strongest_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of two to four words per language."""
    return collocations.top_phrases(load_input(spark, root, "documents"))
