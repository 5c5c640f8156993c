"""Zipped feed archives: read the text lines of the JSON members of every archive.

Archives are rows of a binary table (``path``, ``modificationTime``,
``content``), as ``spark.read.format("binaryFile")`` returns them. Each archive
is opened on an executor by a ``mapInArrow`` function; an archive that fails
its integrity check as a whole yields no lines, only a report row. Lines are
emitted in bounded Arrow batches, so memory per task is one archive plus one
batch. Zip files cannot be split, so parallelism comes from the number of
archives; the scan spreads them over about one partition each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

SCAN_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType(), True),
        T.StructField("member", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("kind", T.StringType(), True),
        T.StructField("error", T.StringType(), True),
    ]
)
LINE_COLUMNS = ["archive", "member", "line_no", "line", "kind"]


def _unzip_lines(batch_rows: int = 8192):
    """Builds the executor-side function; a closure, so workers need not import this package."""

    def unzip(batches):
        import io
        import zipfile

        import pyarrow as pa

        names = ["archive", "member", "line_no", "line", "kind", "error"]
        types = [pa.string(), pa.string(), pa.int32(), pa.string(), pa.string(), pa.string()]
        out = {n: [] for n in names}

        def flush():
            arrays = [pa.array(out[n], type=t) for n, t in zip(names, types)]
            for n in names:
                out[n] = []
            return pa.RecordBatch.from_arrays(arrays, names=names)

        def add(*values):
            for n, v in zip(names, values):
                out[n].append(v)

        def wanted(member: str) -> bool:
            last = member.rsplit("/", 1)[-1]
            return member.endswith(".json") and not last.startswith("._") and not member.startswith("__MACOSX/") and "/__MACOSX/" not in member

        def kind(member: str) -> str:
            if member.startswith("song_data/"):
                return "song"
            if member.startswith("log_data/"):
                return "log"
            return "other"

        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content")
            for i, path in enumerate(paths):
                blob = contents[i].as_py()
                try:
                    zf = zipfile.ZipFile(io.BytesIO(blob or b""))
                    bad = zf.testzip()
                    if bad is not None:
                        raise zipfile.BadZipFile(f"bad member {bad}")
                except Exception as exc:
                    add(path, None, None, None, None, f"{type(exc).__name__}: {exc}")
                    continue
                for info in zf.infolist():
                    if info.is_dir() or not wanted(info.filename):
                        continue
                    text = zf.read(info).decode("utf-8", errors="replace")
                    k = kind(info.filename)
                    for n, line in enumerate(text.split("\n"), start=1):
                        if line.endswith("\r"):
                            line = line[:-1]
                        if not line.strip():
                            continue
                        add(path, info.filename, n, line, k, None)
                        if len(out["archive"]) >= batch_rows:
                            yield flush()
                del blob
            if out["archive"]:
                yield flush()
        if out["archive"]:
            yield flush()

    return unzip


def scan_archives(archives: DataFrame, archives_per_task: int = 1) -> DataFrame:
    """Lines of every readable archive plus one row per unreadable archive (``error`` set).

    Archives are hash partitioned by path into about one partition per
    ``archives_per_task`` archives (the count is read from metadata), so a
    task's input batch holds few archives and memory stays near one archive.
    """
    n = archives.select("path").count()
    parts = max(1, -(-n // archives_per_task))
    spread = archives.select("path", "content").repartition(parts, F.col("path"))
    return spread.mapInArrow(_unzip_lines(), SCAN_SCHEMA)


def archive_lines(scan: DataFrame) -> DataFrame:
    """The JSON-member lines of a scan: archive, member, line_no, line, kind."""
    return scan.where(F.col("error").isNull()).select(*LINE_COLUMNS)


def unreadable_archives(scan: DataFrame) -> DataFrame:
    """Archives that could not be read as a whole, with the reason."""
    return scan.where(F.col("error").isNotNull()).select("archive", "error")


def read_archive_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Zip files matching ``pattern`` as archive rows (path, modificationTime, length, content)."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(pattern)


def list_members(archives: DataFrame) -> DataFrame:
    """The JSON feed files in every archive, by ``place`` in it and unpacked ``size``; an unreadable archive has one row with ``error``.

    Only members in the folders ``song_data`` and ``log_data`` are listed.
    """

    def members(batches):
        import io
        import zipfile

        import pyarrow as pa

        for batch in batches:
            rows = []
            for path, time, content in zip(batch["path"].to_pylist(), batch["modificationTime"].to_pylist(), batch["content"]):
                try:
                    archive = zipfile.ZipFile(io.BytesIO(content.as_py() or b""))
                    if bad := archive.testzip():
                        raise zipfile.BadZipFile(f"bad member {bad}")
                except Exception as exc:
                    rows.append((path, time, None, None, None, f"{type(exc).__name__}: {exc}"))
                    continue
                for place, info in enumerate(archive.infolist()):
                    folder, *rest = info.filename.split("/")
                    if folder in ("song_data", "log_data") and rest and ".." not in rest and rest[-1].endswith(".json") and not rest[-1].startswith("._"):
                        rows.append((path, time, info.filename, place, info.file_size, None))
            columns = zip(*rows) if rows else [[]] * 6
            types = [pa.string(), batch.schema.field("modificationTime").type, pa.string(), pa.int32(), pa.int64(), pa.string()]
            names = ["archive", "modificationTime", "member", "place", "size", "error"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    parts = max(1, archives.select("path").count())
    spread = archives.select("path", "modificationTime", "content").repartition(parts, "path")
    return spread.mapInArrow(members, "archive string, modificationTime timestamp, member string, place int, size long, error string")


def unpack_archives(archives: DataFrame, folder: str, listing: str, bytes_per_task: int = 64 << 20) -> DataFrame:
    """Writes the feed files of all readable archives under ``folder`` and returns the unreadable archives with the reason.

    Of files with the same path, the one in the latest archive wins, by
    modification time and then path; an older file under ``folder`` is replaced.
    Members are dealt to tasks in groups of about ``bytes_per_task``. A repeated
    task writes the same files again. ``folder`` must be a path or URI that
    pyarrow can write to from every executor; ``listing`` is a new folder for the list of members.
    """
    spark = archives.sparkSession
    list_members(archives).write.parquet(listing)
    members = spark.read.parquet(listing)
    latest = F.max(F.struct("modificationTime", "archive", "place", "size")).alias("latest")
    chosen = members.where("error IS NULL").groupBy("member").agg(latest).select("member", "latest.*")
    before = Window.partitionBy("archive").orderBy("place")
    # Small files count as 4 KiB, about what creating one costs.
    group = F.floor(F.sum(F.col("size") + 4096).over(before) / bytes_per_task).alias("group")
    groups = chosen.select("archive", "place", "member", group).groupBy("archive", "group").agg(F.collect_list(F.struct("place", "member")).alias("files"))
    tasks = archives.select(F.col("path").alias("archive"), "content").join(groups, "archive").repartition(max(1, groups.count()), "archive", "group")

    def unpack(batches):
        import io
        import re
        import zipfile

        import pyarrow as pa
        from pyarrow import fs

        store, base = fs.FileSystem.from_uri(re.sub("^file:/+", "/", folder))
        for batch in batches:
            done = 0
            for content, files in zip(batch["content"], batch["files"]):
                archive = zipfile.ZipFile(io.BytesIO(content.as_py()))
                infos = archive.infolist()
                for file in files.as_py():
                    target = f"{base}/{file['member']}"
                    store.create_dir(target.rsplit("/", 1)[0], recursive=True)
                    with store.open_output_stream(target) as out:
                        out.write(archive.read(infos[file["place"]]))
                    done += 1
            yield pa.RecordBatch.from_pydict({"files": pa.array([done])})

    tasks.select("content", "files").mapInArrow(unpack, "files long").agg(F.sum("files")).first()
    return members.where("error IS NOT NULL").select("archive", "error")
