"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Points the neighbours of every node to the smallest node among it and them.

    With ``larger_only`` that is each larger neighbour; otherwise the node
    itself and its smaller neighbours, which ``links`` then holds in ``b``.
    """
    both = links.union(links.select("b", "a")) if larger_only else links
    smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = both.join(smallest, "a")
    if larger_only:
        out = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(smallest.select("a", "low"))
    return out.where("a > b").distinct()


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """Maps every linked ``node`` to its ``root``, the smallest node it is connected to.

    ``links`` has two columns of comparable ids. Each round stores its links as
    a table under ``folder``, a new shared folder, so a lost executor costs one
    round at most. Nodes without links have no row.
    """
    spark = links.sparkSession
    links = links.toDF("a", "b").where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    before, turn = None, 0
    while True:
        now = _checksum(links)
        if now == before or not now[0]:
            break
        before = now
        _to_smallest(_to_smallest(links, True), False).write.parquet(f"{folder}/{turn}")
        links, turn = spark.read.parquet(f"{folder}/{turn}"), turn + 1
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
