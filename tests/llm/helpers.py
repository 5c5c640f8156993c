"""Small tables for the tests of the corpus operators."""

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Documents from (doc_id, text) or (doc_id, text, lang, source) rows."""
    full = [(*r, *("en", "web")[len(r) - 2 :])[:4] for r in rows]
    return spark.createDataFrame([(*r, len(r[1] or "")) for r in full], DOCUMENTS)
