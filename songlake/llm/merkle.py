"""A Merkle manifest of a table: per-group hash trees in a postorder log, with proofs for single rows.

A tree hashes every two neighbouring nodes of a level into one; a node left
alone at the end of a level is hashed by itself. The nodes are logged in
postorder, that is in the order in which they are complete when leaves arrive
from left to right. So a node's place follows from its level and its last leaf
(``place``), and so do the places of the siblings that a proof needs. No node
stores pointers.

The leaves of a tree are split into aligned runs of ``RUN`` leaves. A builder
logs one run, whose nodes lie together in the log at the same places as in a
tree of its own. The tops of the runs are the leaves of the next stage, so a
group with a third of all rows is built by many tasks and stages stay few.

Defined results for odd rows: a null ``group`` value is a group of its own and
sorts first; null ids come first in their group, and rows with equal ids are
ordered by their leaf. Repeated rows are separate leaves. An empty table has an
empty log and no proofs.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from songlake.sources.lake import scratch_root

RUN_LEVELS = 12
RUN = 1 << RUN_LEVELS


def digest(*parts: str) -> str:
    """Hexadecimal SHA-256 of the joined parts."""
    return sha256("".join(parts).encode()).hexdigest()


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of a row: each value as text after its length in bytes and a colon, or ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def place(level: int, last_leaf: int) -> int:
    """Where the log holds the node of ``level`` that ends at ``last_leaf``.

    Before that leaf arrives, ``2 * last_leaf`` nodes less one per set bit of
    ``last_leaf`` are complete; then one node per level follows.
    """
    return 2 * last_leaf - last_leaf.bit_count() + level


def log_nodes(leaves: list[str], levels: int) -> list[str]:
    """All nodes over ``leaves`` up to ``levels`` above them, in postorder."""
    log = []
    for leaf, value in enumerate(leaves):
        log.append(value)
        for level in range(1, levels + 1):
            if (leaf + 1) % (1 << level) and leaf + 1 < len(leaves):
                break
            middle = (leaf >> level << level) + (1 << (level - 1))  # the first leaf of the right child, if there is one
            log.append(digest(log[place(level - 1, middle - 1)], log[-1]) if middle <= leaf else digest(log[-1]))
    return log


def siblings(log: list[str], leaf: int, leaves: int, levels: int) -> list[str]:
    """Steps from a leaf to the top: ``<`` or ``>`` with the sibling before or after it, or ``-`` for a lone node."""
    steps = []
    for level in range(levels):
        other = leaf >> level ^ 1
        if other << level >= leaves:
            steps.append("-")
        else:
            last = min((other + 1) << level, leaves) - 1
            steps.append("<>"[other & 1] + log[place(level, last)])
    return steps


def fold(leaf: str, steps: list[str]) -> str:
    """The root that a leaf and the steps of its proof lead to."""
    for step in steps:
        leaf = digest(*{"<": (step[1:], leaf), ">": (leaf, step[1:]), "-": (leaf,)}[step[0]])
    return leaf


def _numbered(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """Adds ``leaf``, a row's place in its ``tree`` by ``order``, and ``leaves``, the tree's size, without a tree in one task."""
    spark = rows.sparkSession
    spread = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    spread.select("*", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("position")).write.parquet(folder)
    stored = spark.read.parquet(folder)
    runs = stored.groupBy("tree", "task").agg(F.count("*").alias("n"), F.min("position").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select(F.col("tree").alias("t"), F.col("task").alias("k"), (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("leaves"))
    joined = stored.join(runs, F.col("tree").eqNullSafe(F.col("t")) & (F.col("task") == F.col("k")))
    return joined.select(*rows.columns, (F.col("position") + F.col("shift")).alias("leaf"), "leaves")


def _levels(leaves: int) -> int:
    """How many levels of a run lie above ``leaves``: all of a run's, or fewer up to the top of a small tree."""
    return min((leaves - 1).bit_length(), RUN_LEVELS)


def _run_of(leaf: str | Column = "leaf") -> Column:
    return F.shiftright(leaf, RUN_LEVELS)


def _log_runs(nodes: DataFrame) -> DataFrame:
    """One log row per run of the nodes (tree, leaf, leaves, digest): its nodes in postorder."""
    kind = nodes.schema["tree"].dataType.simpleString()

    def build(run: pa.Table) -> pa.Table:
        run, leaves = run.sort_by("leaf"), run["leaves"][0].as_py()
        log = log_nodes(run["digest"].to_pylist(), _levels(leaves))
        return pa.table(
            [run["tree"].slice(0, 1), run["run"].slice(0, 1), run["leaves"].slice(0, 1), pa.array([log]), pa.array([log[-1]])],
            ["tree", "run", "leaves", "nodes", "top"],
        )

    runs = nodes.select("tree", _run_of().alias("run"), "leaf", "leaves", "digest").groupBy("tree", "run")
    return runs.applyInArrow(build, f"tree {kind}, run long, leaves long, nodes array<string>, top string")


def _steps(nodes: DataFrame, runs: DataFrame) -> DataFrame:
    """Adds ``steps``, the proof up to the top of the tree, to rows with (tree, leaf); ``runs`` have their own steps as ``above``."""
    kept = [f for f in nodes.schema if f.name != "leaves"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", steps array<string>"

    def extract(rows: pa.Table, run: pa.Table) -> pa.Table:
        if not len(rows):
            return rows.select([f.name for f in kept]).append_column("steps", pa.array([], pa.list_(pa.string())))
        log, above, leaves = run["nodes"][0].as_py(), run["above"][0].as_py(), run["leaves"][0].as_py()
        first = run["run"][0].as_py() << RUN_LEVELS
        size = min(leaves - first, RUN)
        steps = [siblings(log, leaf - first, size, _levels(leaves)) + above for leaf in rows["leaf"].to_pylist()]
        return rows.select([f.name for f in kept]).append_column("steps", pa.array(steps, pa.list_(pa.string())))

    keyed = nodes.withColumn("run", _run_of())
    return keyed.groupBy("tree", "run").cogroup(runs.groupBy("tree", "run")).applyInArrow(extract, schema)


def _grow(leaves: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Logs the trees over numbered leaves; returns each tree's root and the runs of leaves with the steps above them."""
    spark = leaves.sparkSession
    stages, nodes, largest = [], leaves, leaves.agg(F.max("leaves")).first()[0] or 0
    while True:
        path = f"{folder}/log/{len(stages)}"
        _log_runs(nodes).write.parquet(path)
        stages.append(spark.read.parquet(path))
        if largest <= RUN:
            break
        nodes = stages[-1].where(F.col("leaves") > RUN).select(
            "tree", F.col("run").alias("leaf"), (_run_of(F.col("leaves") - 1) + 1).alias("leaves"), F.col("top").alias("digest")
        )
        largest = -(-largest // RUN)
    tops = [s.where(F.col("leaves") <= RUN).select("tree", F.col("top").alias("root")) for s in stages]
    roots = tops[0]
    for top in tops[1:]:
        roots = roots.union(top)
    nothing = F.array().cast("array<string>")
    above = stages[-1].withColumn("above", nothing)
    for stage in reversed(stages[:-1]):
        tall = stage.where(F.col("leaves") > RUN).withColumn("leaf", F.col("run"))
        proved = _steps(tall.select("tree", "leaf"), above).select("tree", F.col("leaf").alias("run"), F.col("steps").alias("above"))
        joined = stage.join(proved.toDF("t", "r", "above"), F.col("tree").eqNullSafe(F.col("t")) & (F.col("run") == F.col("r")), "left")
        above = joined.select("tree", "run", "leaves", "nodes", "top", F.coalesce("above", nothing).alias("above"))
    return roots, above


def manifest(rows: DataFrame, group: str, order: str, leaf: str, folder: str | None = None) -> DataFrame:
    """Logs a tree per value of ``group`` and one over their roots; returns all rows with proofs.

    ``leaf`` names the column with a row's digest. The result has the row as a
    struct ``row``, its tree's root as ``subroot``, the ``root`` of all, and the
    ``steps`` between leaf and root for ``fold``. ``folder`` is a new shared folder, which keeps the log as tables of runs.
    """
    folder = folder or scratch_root(rows.sparkSession, "manifest")
    spark = rows.sparkSession
    keyed = rows.select(F.struct("*").alias("row"), F.col(group).alias("tree"), F.col(order).alias("key"), F.col(leaf).alias("digest"))
    leaves = _numbered(keyed, ["key", "digest"], f"{folder}/leaves")
    roots, runs = _grow(leaves.select("tree", "leaf", "leaves", "digest"), f"{folder}/groups")
    roots.write.parquet(f"{folder}/subroots")
    subroots = spark.read.parquet(f"{folder}/subroots").select(F.lit(0).alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest"))
    tops = _numbered(subroots, ["name"], f"{folder}/ordered_subroots")
    root, top_runs = _grow(tops.select("tree", "leaf", "leaves", "digest"), f"{folder}/whole")
    proved = _steps(tops, top_runs).join(root, "tree").select(
        F.col("name").alias("n"), F.col("digest").alias("subroot"), "root", F.col("steps").alias("last_steps")
    )
    found = _steps(leaves.drop("key", "digest"), runs).join(proved, F.col("tree").eqNullSafe(F.col("n")))
    return found.select("row", "subroot", "root", F.concat("steps", "last_steps").alias("steps"))


def folded_root(leaf: Column, steps: Column) -> Column:
    """``fold`` for columns."""

    @F.arrow_udf("string")
    def folded(leaves: pa.Array, proofs: pa.Array) -> pa.Array:
        return pa.array([fold(value.as_py(), proof.as_py()) for value, proof in zip(leaves, proofs)], pa.string())

    return folded(leaf, steps)


def proof_digest(steps: Column) -> Column:
    """SHA-256 of a proof's siblings in order."""
    return F.sha2(F.concat_ws("", F.transform(steps, lambda s: F.substring(s, 2, 64))), 256)
