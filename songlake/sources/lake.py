"""The Parquet lake: tables addressed by a root URI and a name.

A table lives in ``<root>/<name>``. Writes replace the whole table by default,
or only the partitions present in the new rows with ``replace="partitions"``.
Reads use the declared schema, so partition values keep their declared type
(an ``artist_id`` of '007' stays text) and an empty table reads as zero rows.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from songlake.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def load_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads an input table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


# Layouts whose partition columns take many values (one folder per artist and
# year): each value is written by one task, spread over a fixed number of
# tasks. Other layouts have few values (months), which every task writes side by side.
MANY_VALUED = {"songs"}
# Partition values that one task writes side by side; with more, it sorts its rows by them.
OPEN_FILES = 24
# Rows, or names of folders, that a task hands on at a time.
ROWS_TOGETHER = 8192


def write_table(
    df: DataFrame,
    root: str,
    name: str,
    partition_by: list[str] | None = None,
    replace: str = "table",
) -> str:
    """Stores ``df`` as Parquet table ``name`` under ``root`` and returns its path.

    ``replace="table"`` clears the whole table first; ``replace="partitions"``
    replaces only the partitions that occur in ``df`` and keeps all others.

    Rows of a layout with few partition values (months) are written by the task
    that has them, into one file per value: they are neither shuffled nor
    sorted, which matters for a fact with many more rows than its sources. Its
    files use Parquet's delta encodings, in which ascending ids and repeated
    texts take almost no room. For a many-valued layout, rows are hash
    partitioned on the partition columns into a fixed number of tasks, so each
    folder gets one file and no single task writes them all.
    """
    if replace not in ("table", "partitions"):
        raise ValueError("replace must be 'table' or 'partitions'")
    if partition_by is None:
        partition_by = TABLES[name][1] if name in TABLES else []
    path = table_path(root, name)
    writer_df = df
    if partition_by and name in MANY_VALUED:
        tasks = 4 * df.sparkSession.sparkContext.defaultParallelism
        if replace == "table" and is_mounted(df.sparkSession, path):
            df.limit(0).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
            _write_folders(df, path, partition_by, tasks)
            return path
        writer_df = df.repartition(tasks, *partition_by)
    writer = writer_df.write.mode("overwrite")
    if partition_by and name not in MANY_VALUED:
        writer = writer.option("parquet.writer.version", "PARQUET_2_0")
    if replace == "partitions":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with held_setting(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES)):
        writer.parquet(path)
    return path


def is_mounted(spark: SparkSession, path: str) -> bool:
    """True for a path in the file system of every machine, such as a network share."""
    return path.startswith("file:/") or (path.startswith("/") and spark.sparkContext.master.startswith("local"))


# Characters that Spark writes as %XX in the folder name of a partition value.
ESCAPED = "%\"#'*/:=?\\{[]^\x7f" + "".join(map(chr, range(1, 32)))


def partition_folder(df: DataFrame, partition_by: list[str]) -> Column:
    """The folder of a row's partition below its table, named as Spark names it."""
    parts = []
    for name in partition_by:
        text = F.col(name).cast("string")
        if isinstance(df.schema[name].dataType, T.StringType):
            text = reduce(lambda c, x: F.replace(c, F.lit(x), F.lit(f"%{ord(x):02X}")), ESCAPED, text)
        parts.append(F.concat(F.lit(f"{name}="), F.coalesce(F.nullif(text, F.lit("")), F.lit("__HIVE_DEFAULT_PARTITION__"))))
    return F.concat_ws("/", *parts)


def grows_by_files(spark: SparkSession, root: str, name: str) -> bool:
    """True for a table whose folders can get more files with ``add_files``."""
    return name in MANY_VALUED and is_mounted(spark, table_path(root, name))


def add_files(df: DataFrame, root: str, name: str, label: str) -> None:
    """Adds rows to a mounted table of very many small folders, leaving its present files as they are.

    Each folder with new rows gets one file named after ``label``. Adding the
    same rows again under the same label writes the same files, not more.
    """
    tasks = 4 * df.sparkSession.sparkContext.defaultParallelism
    _write_folders(df, table_path(root, name), TABLES[name][1], tasks, label)


def _write_folders(df: DataFrame, path: str, partition_by: list[str], tasks: int, label: str | None = None) -> None:
    """Adds ``df`` to a mounted table with very many small folders, each written by one of ``tasks`` tasks.

    Without its native library, Hadoop starts a process for every file that it
    creates on a mounted file system, which takes far longer than writing a few rows. Here tasks write
    the files themselves. A file gets its name once it is complete, and a
    repeated task writes the same files again.
    """
    base, file = re.sub("^file:/+", "/", path), f"part-{label or uuid.uuid4().hex}.snappy.parquet"

    def write(batches):
        import os

        import pyarrow as pa
        import pyarrow.compute as pc
        import pyarrow.parquet as pq

        folder, writer, rows = None, None, 0

        def finish():
            if writer:
                writer.close()
                os.replace(f"{base}/{folder}/.{file}.{os.getpid()}", f"{base}/{folder}/{file}")

        for batch in batches:
            data, start = batch.drop_columns(["_folder"]), 0
            runs = pc.run_end_encode(batch["_folder"])
            for name, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                if name != folder:
                    finish()
                    folder = name
                    os.makedirs(f"{base}/{folder}", exist_ok=True)
                    writer = pq.ParquetWriter(f"{base}/{folder}/.{file}.{os.getpid()}", data.schema, store_schema=False)
                writer.write_batch(data.slice(start, end - start))
                start = end
            rows += batch.num_rows
        finish()
        yield pa.RecordBatch.from_pydict({"rows": pa.array([rows], pa.int64())})

    placed = df.withColumn("_folder", partition_folder(df, partition_by)).drop(*partition_by)
    placed.repartition(tasks, "_folder").sortWithinPartitions("_folder").mapInArrow(write, "rows long").agg(F.sum("rows")).collect()


@contextmanager
def held_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Holds a session setting at ``value`` for a while."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def clear_partition(spark: SparkSession, root: str, name: str, values: dict) -> None:
    """Empties one partition of a stored table, leaving every other partition as it is.

    Dynamic overwrite cannot empty a partition (no rows, nothing written), so
    this uses a static-partition ``INSERT OVERWRITE`` through a temporary
    external table over the same location; dropping it keeps the data.
    """
    schema, partition_by = TABLES[name]
    table = f"songlake_{name}_{uuid.uuid4().hex}"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE {table} ({cols}) USING parquet PARTITIONED BY ({', '.join(partition_by)}) "
        f"LOCATION '{table_path(root, name)}'"
    )
    try:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        data = [f for f in schema.fields if f.name not in partition_by]
        view = f"{table}_rows"
        spark.createDataFrame([], T.StructType(data)).createOrReplaceTempView(view)
        spec = ", ".join(f"{k}={int(v)}" for k, v in values.items())
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({spec}) SELECT {', '.join(f.name for f in data)} FROM {view}")
        spark.catalog.dropTempView(view)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def _partition_value(name: str) -> Column:
    """The text of a partition value in the path of a row's file; NULL for Spark's default partition."""
    text = F.regexp_extract("_metadata.file_path", f"/{name}=([^/]*)/", 1)
    for _ in range(2):  # the path is a URI of a folder name that is escaped itself
        text = F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    return F.nullif(text, F.lit("__HIVE_DEFAULT_PARTITION__"))


def read_table(
    spark: SparkSession, root: str, name: str, schema: T.StructType | None = None, columns: list[str] | None = None
) -> DataFrame:
    """Reads table ``name`` back with its declared schema, partition values restored; with ``columns``, only those.

    Spark's partition discovery takes time with the square of the number of
    folders. For a many-valued layout each row's values are therefore taken
    from the path of its file.
    """
    if schema is None:
        schema = TABLES[name][0]
    if name in MANY_VALUED and is_mounted(spark, table_path(root, name)):
        return _read_folders(spark, table_path(root, name), schema, TABLES[name][1], columns)
    if columns is not None:
        return read_table(spark, root, name, schema).select(*columns)
    if name in MANY_VALUED:
        partition_by = TABLES[name][1]
        stored = T.StructType([f for f in schema.fields if f.name not in partition_by])
        rows = spark.read.schema(stored).option("recursiveFileLookup", True).parquet(table_path(root, name))
        return rows.select("*", *[_partition_value(c).cast(schema[c].dataType).alias(c) for c in partition_by])
    return spark.read.schema(schema).parquet(table_path(root, name))


def _read_folders(
    spark: SparkSession, path: str, schema: T.StructType, partition_by: list[str], columns: list[str] | None = None
) -> DataFrame:
    """Reads a mounted table with very many small folders, which are listed and read by many tasks.

    Spark takes several milliseconds to open a file, much longer than reading
    the few rows in it takes, and lists all files in its driver first. As
    ``_write_folders`` does for writing, tasks therefore open the files themselves.
    Of files without wanted ``columns`` only the footers are read.
    """
    columns = schema.fieldNames() if columns is None else columns
    base, tasks, together = re.sub("^file:/+", "/", path), 4 * spark.sparkContext.defaultParallelism, ROWS_TOGETHER
    stored = T.StructType([f for f in schema.fields if f.name in columns and f.name not in partition_by])
    texts = T.StructType([T.StructField(name, T.StringType()) for name in partition_by])
    arrow = to_arrow_schema(stored)

    def visible(folder):
        """The names in a folder, less those of hidden and unfinished files."""
        import os

        return sorted(name for name in os.listdir(f"{base}{folder}") if name[0] not in "._")

    def subfolders(batches):
        import pyarrow as pa

        for batch in batches:
            for folder in batch["_folder"].to_pylist():
                names = [f"{folder}/{name}" for name in visible(folder) if "=" in name]
                for start in range(0, len(names), together):
                    yield pa.RecordBatch.from_pydict({"_folder": pa.array(names[start : start + together], pa.string())})

    def rows(batches):
        from urllib.parse import unquote

        import pyarrow as pa
        import pyarrow.parquet as pq

        def parts(file):
            """The wanted columns of a file in pieces, each with its number of rows."""
            if arrow.names:  # threads of its own cost more than reading a small file
                for part in file.iter_batches(together, columns=arrow.names, use_threads=False):
                    yield [part[f.name].cast(f.type) if f.name in part.schema.names else pa.nulls(len(part), f.type) for f in arrow], len(part)
            else:
                for start in range(0, file.metadata.num_rows, together):
                    yield [], min(together, file.metadata.num_rows - start)

        names, held, n = arrow.names + partition_by, [], 0
        for batch in batches:
            for folder in batch["_folder"].to_pylist():
                found = [unquote(part.partition("=")[2]) for part in folder.split("/")[1:]]
                values = [None if text == "__HIVE_DEFAULT_PARTITION__" else text for text in found]
                for name in visible(folder):
                    with pq.ParquetFile(f"{base}{folder}/{name}") as file:
                        for read, length in parts(file):
                            places = [pa.repeat(pa.scalar(value, pa.string()), length) for value in values]
                            held.append(pa.RecordBatch.from_arrays(read + places, names))
                            n += length
                            if n >= together:
                                yield pa.concat_batches(held)
                                held, n = [], 0
        if held:
            yield pa.concat_batches(held)

    folders = spark.range(1).select(F.lit("").alias("_folder"))
    for _ in partition_by:
        folders = folders.mapInArrow(subfolders, "_folder string").repartition(tasks, "_folder")
    read = folders.mapInArrow(rows, T.StructType(stored.fields + texts.fields))
    return read.select(*stored.fieldNames(), *[F.col(c).cast(schema[c].dataType).alias(c) for c in partition_by]).select(*columns)


def scratch_root(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the cluster's checkpoint folder.

    The folder is taken from ``spark.checkpoint.dir``, the shared location the
    cluster names for reliable checkpoints, so every executor can read what
    another wrote. A local session without that setting gets a new temporary
    folder; any other session must set it.
    """
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{job}-{uuid.uuid4().hex}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a temporary one."""
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="songlake-"))
        base = sc.getCheckpointDir()
    return base


def table_counts(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """One row per stored table: ``table_name`` and ``row_count``, counted by Spark."""
    parts = [
        read_table(spark, root, n, columns=TABLES[n][1] or None).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count"
        )
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
