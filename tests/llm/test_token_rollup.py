import os

from songlake.llm import token_rollup as R
from tests.llm.helpers import documents


def test_totals_follow_inserts_deletes_and_revisions(spark, workdir):
    rows = [(1, "one two"), (2, "three", None, "a"), (3, None, "de", None), (4, "", "de", None), (4, "", "de", None), (5, "gone", "fr", "b")]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = documents(spark, rows).withColumn("tokens", R.F.lit("own"))
    counts = docs.select("doc_id", "source", "lang", R.F.lit("v1").alias("tokenizer"), R.token_count(R.F.col("text"), path).alias("tokens"))
    root = workdir + "/totals"
    R.commit(R.inserted(counts), root, "first")
    R.commit(R.inserted(counts), root, "first")
    R.commit(R.deleted(counts.where("doc_id = 5")), root, "second")
    old = counts.where("doc_id = 1")
    R.commit(R.revised(old, old.withColumn("tokens", R.F.lit(7)).withColumn("tokenizer", R.F.lit("v2"))), root, "third")
    R.commit(R.inserted(counts.limit(0)), root, "empty")
    got = {tuple(r) for r in R.totals(spark, root).collect()}
    assert got == {("a", None, "v1", 1, 1), (None, "de", "v1", 3, 0), ("web", "en", "v2", 1, 7)}
