"""Joins documents whose word n-gram sets have a high Jaccard similarity, by a blocked sparse matrix product.

The incidence matrix has a row per different n-gram set and a column per
n-gram. The product of the matrix with its transpose holds the overlap of every
two rows. Only the part that can hold a link is computed:

- Columns are ordered from rare to frequent. Rows with similarity t share a
  column among the first ``n - ceil(t * n) + 1`` of each, so no others are kept.
- In each column every row is first multiplied with one row, the column's hub:
  the row with the fewest n-grams of its own, which among edited copies of a text
  is the text itself. Groups of near copies become components here, at a cost
  linear in their size.
- Then rows of different components are multiplied, in blocks of similar set
  size. Their overlap counts add up over the columns, and pairs whose set sizes
  and places rule out the needed overlap are discarded.

For the pairs left, each set's parities are compared first: whether an odd number
of its n-grams falls into each of 2048 bins. Two sets differ in at least as many
n-grams as their parities differ in bins, which rules out most pairs. The others
are compared over their whole sets, so every link is exact.

Frequencies add up the n-grams that occur more than once among some thousand
texts, in an array of fixed size. They only decide the order, so an imprecise
count costs time but loses no link.

Defined results for odd rows: a text that is null, empty or blank has no n-grams
and links with nothing; one with fewer words than an n-gram is one n-gram of all
its words. Copies and repeated rows share a component. A null ``doc_id`` never
names a component unless all its documents lack an id. An empty table gives no
rows. Extra columns of the input are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlake.llm.components import connected_components
from songlake.llm.words import WordCodes, key_filter, passes, sequence_codes
from songlake.sources.lake import scratch_root

COUNTERS = 1 << 22
COUNTED_AT_ONCE = 1 << 20
PARITY_BITS = 11


def ngram_set(text: bytes | None, size: int, codes: WordCodes) -> np.ndarray:
    """Sorted codes of the different n-grams of a UTF-8 text: A-Z lower-cased, words split at ASCII white space."""
    words = (text or b"").lower().split()
    return np.unique(sequence_codes(codes.encode(words), min(size, len(words)))) if words else np.empty(0, np.uint64)


def _sets(texts: pa.Array, size: int, codes: WordCodes):
    for text in texts.cast(pa.large_string()).cast(pa.large_binary()):
        yield ngram_set(text.as_py(), size, codes)


def _set_id(ngrams: np.ndarray) -> int | None:
    return xxhash.xxh64_intdigest(ngrams.tobytes()) - (1 << 63) if len(ngrams) else None


def _parities(ngrams: np.ndarray) -> np.ndarray:
    """One bit per bin: whether an odd number of the n-grams falls into it."""
    bins = np.bincount((ngrams >> np.uint64(64 - PARITY_BITS)).view(np.int64), minlength=1 << PARITY_BITS)
    return np.packbits((bins & 1).astype(np.uint8)).view(np.int64)


def _least_overlap(size, percent: int):
    """The overlap that a set needs at least to reach the similarity with any other."""
    return -(-percent * size // 100)


def _store_sets(docs: DataFrame, size: int, path: str) -> None:
    """Stores each row's set id, size and parities (``part`` is sets), and n-grams met repeatedly with their counts (``part`` is counts)."""

    names = ["doc_id", "set_id", "n_shingles", "parities", "part"]
    bits = pa.list_(pa.int64())

    def measure(batches):
        codes, held, length = WordCodes(), [], 0
        for batch in batches:
            ids, sizes, parities = [], [], []
            for ngrams in _sets(batch["text"], size, codes):
                ids.append(_set_id(ngrams))
                sizes.append(len(ngrams))
                parities.append(_parities(ngrams))
                held.append(ngrams)
                length += len(ngrams)
                if length >= COUNTED_AT_ONCE:
                    yield repeated(held)
                    held, length = [], 0
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(parities, bits), pa.array(["sets"] * len(ids), pa.string())], names)
        if held:
            yield repeated(held)

    def repeated(held):
        ngrams, counts = np.unique(np.concatenate(held), return_counts=True)
        often = counts > 1
        ngrams, counts = ngrams[often].view(np.int64), counts[often]
        return pa.RecordBatch.from_arrays([pa.nulls(len(counts), ids_type), pa.array(ngrams), pa.array(counts), pa.nulls(len(counts), bits), pa.array(["counts"] * len(counts), pa.string())], names)

    from pyspark.sql.pandas.types import to_arrow_type

    ids_type = to_arrow_type(docs.schema["doc_id"].dataType)
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text").mapInArrow(
        measure, f"doc_id {kind}, set_id long, n_shingles long, parities array<long>, part string"
    )
    rows.write.parquet(path)


def _frequencies(counts: DataFrame) -> np.ndarray:
    """How frequent the n-grams of each counter are, as a logarithm from 0 to 255."""
    level = F.least(F.floor(4 * F.log2("total")), F.lit(255)).cast("int")
    counter = F.col("set_id").bitwiseAND(COUNTERS - 1).alias("counter")
    found = counts.groupBy(counter).agg(F.sum("n_shingles").alias("total")).select("counter", level.alias("level")).toArrow()
    levels = np.zeros(COUNTERS, np.uint8)
    levels[found["counter"].to_numpy()] = found["level"].to_numpy()
    return levels


def _entries(docs: DataFrame, size: int, percent: int, levels: np.ndarray) -> DataFrame:
    """The entries of the incidence matrix that can show a link: column, row, and its place in the row of ``size``.

    ``own`` is how many of the row's entries are n-grams not met repeatedly.
    """

    def find(batches):
        codes = WordCodes()
        for batch in batches:
            found, ids, sizes, own = [np.empty(0, np.uint64)], [], [], []
            for ngrams in _sets(batch["text"], size, codes):
                if len(ngrams):
                    level = levels[ngrams & np.uint64(COUNTERS - 1)]
                    first = np.argsort(level, kind="stable")[: len(ngrams) - _least_overlap(len(ngrams), percent) + 1]
                    found.append(ngrams[first])
                    own.append(np.count_nonzero(level[first] == 0))
                    ids.append(_set_id(ngrams))
                    sizes.append(len(ngrams))
            lengths = [len(f) for f in found[1:]]
            places = [np.arange(n, dtype=np.int32) for n in lengths] or [np.empty(0, np.int32)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate(found).view(np.int64)),
                    pa.array(np.repeat(np.array(ids, np.int64), lengths)),
                    pa.array(np.repeat(np.array(sizes, np.int32), lengths)),
                    pa.array(np.concatenate(places)),
                    pa.array(np.repeat(np.array(own, np.int32), lengths)),
                ],
                ["column", "row", "size", "place", "own"],
            )

    return docs.select("text").mapInArrow(find, "column long, row long, size int, place int, own int")


def _set_table(docs: DataFrame, size: int) -> DataFrame:
    @F.arrow_udf("struct<row:long,ngrams:array<long>>")
    def sets(texts: pa.Array) -> pa.Array:
        codes = WordCodes()
        found = list(_sets(texts, size, codes))
        ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
        ngrams = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.empty(0, np.uint64), *found]).view(np.int64)))
        return pa.StructArray.from_arrays([pa.array(map(_set_id, found), pa.int64()), ngrams], ["row", "ngrams"])

    return docs.select(sets("text").alias("set")).select("set.*")


def _not_ruled_out(pairs: DataFrame, measured: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets can be similar enough by their sizes and parities."""
    needed = key_filter(pairs.select(F.explode(F.array("a", "b")).alias("set_id")), "set_id")
    known = measured.where("set_id IS NOT NULL").where(passes(needed, F.coalesce("set_id", F.lit(0))))
    known = known.groupBy("set_id").agg(F.any_value("parities"), F.any_value("n_shingles"))
    both = pairs.join(known.toDF("a", "a_bits", "a_size"), "a").join(known.toDF("b", "b_bits", "b_size"), "b")
    differing = "aggregate(zip_with(a_bits, b_bits, (x, y) -> bit_count(x ^ y)), 0L, (n, bits) -> n + bits)"
    return both.where(f"{100 + percent} * {differing} <= {100 - percent} * (a_size + b_size)").select("a", "b")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    both = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    overlap = F.size(F.array_intersect("left", "right")).cast("long")
    sized = both.select("a", "b", overlap.alias("overlap"), (F.size("left") + F.size("right")).alias("total"))
    return sized.where(f"100 * overlap >= {percent} * (total - overlap)").select("a", "b")


def _can_link(shared: str, percent: int) -> str:
    """Whether two rows with ``shared`` common columns up to their places can reach the similarity."""
    rest = "least(a_size - a_place, b_size - b_place) - 1"
    return f"{100 + percent}L * ({shared} + {rest}) >= {percent}L * (a_size + b_size)"


def _early(percent: int) -> str:
    """Whether a common column can be the first of two similar rows: enough others must follow it in both.

    All common columns before one that passes pass as well, so counts up to it stay whole.
    """
    fits = f"100L * least(a_size, b_size) >= {percent}L * greatest(a_size, b_size)"
    return f"{fits} AND {100 + percent}L * least(a_size - a_place, b_size - b_place) >= {percent}L * (a_size + b_size)"


def _block_products(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs of rows of different components that can be similar, by their overlap in the entries' columns.

    A block holds the rows whose set sizes lie within a factor of one similarity,
    so a row meets larger ones in its own block and the next.
    """
    block = F.floor(F.log("size") / np.log(100 / percent)).cast("int")
    left = entries.select("column", block.alias("block"), *[F.col(c).alias(f"a_{c}") for c in ("row", "size", "place", "root")])
    right = entries.select(
        "column", F.explode(F.array(block, block + 1)).alias("block"), *[F.col(c).alias(f"b_{c}") for c in ("row", "size", "place", "root")]
    )
    larger = "(a_size > b_size OR a_size = b_size AND a_row > b_row)"
    met = left.join(right, ["column", "block"]).where(f"a_root <> b_root AND {larger} AND {_early(percent)}")
    sums = met.groupBy("a_row", "b_row").agg(
        F.count("*").alias("shared"), *[F.max(c).alias(c) for c in ("a_size", "b_size", "a_place", "b_place")]
    )
    return sums.where(_can_link("shared", percent)).select(F.col("a_row").alias("a"), F.col("b_row").alias("b"))


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable over links.

    Two documents are linked when their sets of ``size``-word n-grams have at
    least ``percent`` % of their union in common.
    """
    spark, folder = docs.sparkSession, scratch_root(docs.sparkSession, "ngram_join")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    _store_sets(docs, size, f"{folder}/measured")
    measured = spark.read.parquet(f"{folder}/measured")
    sets = measured.where("part = 'sets'").select("doc_id", "set_id", "n_shingles")
    levels = _frequencies(measured.where("part = 'counts'"))
    firsts = stored(sets.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("first_id")), "firsts")
    # Other copies of a set may pass too; their entries repeat the first one's and change no result.
    doc_key = F.xxhash64("doc_id")
    first_docs = docs.where(passes(key_filter(firsts.select(F.xxhash64("first_id").alias("key")), "key"), doc_key))
    entries = stored(_entries(first_docs, size, percent, levels), "entries")
    # Most columns have one entry. They are dropped before the join, but for some that pass the filter by chance.
    repeated = entries.groupBy("column").agg(F.count("*").alias("n")).where("n > 1")
    entries = entries.where(passes(key_filter(repeated, "column"), F.col("column")))
    hub, rows = F.min(F.struct("own", "row", "size", "place")).alias("hub"), (F.min("row") < F.max("row")).alias("rows")
    hubs = entries.groupBy("column").agg(hub, rows).where("rows").drop("rows")
    shared = stored(entries.drop("own").join(hubs, "column"), "shared")

    def links(pairs: DataFrame, name: str) -> DataFrame:
        candidates = stored(pairs, f"{name}_candidates")
        pairs = stored(_not_ruled_out(candidates, measured.where("part = 'sets'"), percent), f"{name}_pairs")
        rows = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
        needed = key_filter(firsts.join(rows, "set_id").select(F.xxhash64("first_id").alias("key")), "key")
        return stored(_linked(pairs, stored(_set_table(docs.where(passes(needed, doc_key)), size), f"{name}_sets"), percent), name)

    met = shared.where("row <> hub.row").select(
        F.col("hub.row").alias("a"), F.col("row").alias("b"), F.col("hub.size").alias("a_size"), F.col("size").alias("b_size"),
        F.col("hub.place").alias("a_place"), F.col("place").alias("b_place"),
    )
    to_hubs = links(met.where(_early(percent)).select("a", "b").distinct(), "to_hubs")
    roots = connected_components(to_hubs, f"{folder}/hub_components")
    rooted = stored(
        shared.drop("hub").join(roots.withColumnRenamed("node", "row"), "row", "left").withColumn("root", F.coalesce("root", "row")), "rooted"
    )
    split = rooted.groupBy("column").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    others = links(_block_products(rooted.join(split.select("column"), "column", "left_semi"), percent), "others")
    roots = connected_components(to_hubs.union(others), f"{folder}/components")
    grouped = firsts.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "set_id", "first_id", F.coalesce("root", "set_id").alias("root")
    )
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "root").select("set_id", "component_id")
    return sets.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )
