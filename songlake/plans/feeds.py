"""Jobs over raw feed files: scans, schema inference, validation and archive ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from songlake.functions import columns as C
from songlake.schemas import LOG_EVENT, SONG_FILE_FIELDS
from songlake.sources import archives as A
from songlake.sources import feeds as FD
from songlake.sources.lake import load_input, scratch_root, table_path, write_table
from songlake.streaming.sources import write_batch


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return load_input(spark, root, "raw_files")


def song_file_scan(spark: SparkSession, root: str) -> DataFrame:
    return FD.scan_song_lines(_raw(spark, root))


def log_file_scan(spark: SparkSession, root: str) -> DataFrame:
    return FD.scan_log_lines(_raw(spark, root))


def _type_name(kind: T.DataType) -> str:
    """A merged JSON type in lower-case DDL; values of mixed kinds, and keys that are always null, are strings."""
    if isinstance(kind, T.StructType):
        return f"struct<{','.join(f'{f.name}:{_type_name(f.dataType)}' for f in sorted(kind, key=lambda f: f.name))}>"
    if isinstance(kind, T.ArrayType):
        return f"array<{_type_name(kind.elementType)}>"
    if isinstance(kind, (T.LongType, T.DecimalType)):  # decimals are integers of more than 18 digits
        return "bigint"
    return kind.simpleString() if isinstance(kind, (T.DoubleType, T.BooleanType)) else "string"


def infer_line_schema(lines: DataFrame) -> dict[str, str]:
    """Every top-level key of the JSON objects in ``line``, case kept, with its merged type.

    With a line that is not an object there is
    also a field ``_corrupt_record``.
    """
    # With an exponent, a number such as 2.0 stays a fraction instead of becoming an integer.
    exact = F.regexp_replace("line", r"(\d\.\d+)(?=\s*[,}\]])", "$1e0")
    kind = FD.merged_json_type(lines, F.when(FD.is_json_object("line"), exact))
    others = lines.where(~FD.is_json_object("line")).head(1)
    found = {f.name: _type_name(f.dataType) for f in kind} if isinstance(kind, T.StructType) else {}
    return found | ({"_corrupt_record": "string"} if others else {})


def json_schema_inference(spark: SparkSession, root: str) -> DataFrame:
    """One row per feed and top-level field with the merged JSON type, in lower-case DDL."""
    raw = _raw(spark, root)
    feeds = {"song": FD.song_lines(raw), "log": FD.log_lines(raw)}
    rows = [(feed, *field) for feed, lines in feeds.items() for field in infer_line_schema(lines).items()]
    return spark.createDataFrame(rows, "feed string, field string, type string")


def zipped_feed_scan(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The lines of all readable archives; table ``unreadable_archives`` under ``out`` reports the others."""
    out = out or scratch_root(spark, "zipped_feed_scan")
    path = table_path(out, "archive_scan")
    A.scan_archives(load_input(spark, root, "feed_archives")).write.mode("overwrite").parquet(path)
    scan = spark.read.parquet(path)
    write_table(A.unreadable_archives(scan), out, "unreadable_archives", [])
    return A.archive_lines(scan)


def corrupt_line_quarantine(spark: SparkSession, root: str, out: str | None = None, delivery: int = 0) -> DataFrame:
    """Appends good log lines to an events table and bad ones, with text and reason, to a quarantine.

    Each delivery is appended under its own number, so running one again
    replaces its rows and no others. Returns the verdict of every line in the
    two stored tables.
    """
    out = out or scratch_root(spark, "corrupt_line_quarantine")
    store = f"{scratch_root(spark, 'line_verdicts')}/verdicts"
    FD.line_verdicts(_raw(spark, root)).write.parquet(store)
    landed = spark.read.parquet(store)
    events, quarantine = table_path(out, "events"), table_path(out, "quarantine")
    write_batch(landed.where("verdict = 'ok'").drop("line", "verdict"), events, delivery)
    write_batch(landed.where("verdict <> 'ok'").select("path", "line_no", "line", "verdict"), quarantine, delivery)
    keys = "path string, line_no int"
    good = spark.read.schema(keys).parquet(events).withColumn("verdict", F.lit("ok"))
    bad = spark.read.schema(f"{keys}, verdict string").parquet(quarantine)
    return good.unionByName(bad).select("path", "line_no", "verdict")


def late_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Per filing date: lines, lines of earlier days (late), of later days (early), and the worst delay."""
    scan = FD.scan_log_lines(_raw(spark, root)).where(F.col("ts").isNotNull())
    dated = scan.select(FD.file_date("path").alias("file_date"), "ts").where(F.col("file_date").isNotNull())
    ev = C.utc_date("ts")
    late = ev < F.col("file_date")
    delay_h = (F.unix_date("file_date").cast("long") * C.MS_PER_DAY - F.col("ts")) / 3_600_000.0
    return dated.groupBy("file_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(late, F.lit(1))).alias("late_lines"),
        F.count(F.when(ev > F.col("file_date"), F.lit(1))).alias("early_lines"),
        F.max(F.when(late, delay_h)).alias("max_late_hours"),
    )


def _parse_archive_lines(lines: DataFrame, kind: str) -> DataFrame:
    schema = SONG_FILE_FIELDS if kind == "song" else LOG_EVENT
    j = FD.parse_json(F.col("line"), schema)
    keep = lines.where((F.col("kind") == kind) & FD.is_json_object("line"))
    extra = [FD.track_id("member").alias("track_id")] if kind == "song" else []
    return keep.select("archive", "member", "line_no", *extra, j.alias("j")).select(
        "archive", "member", "line_no", *(["track_id"] if kind == "song" else []),
        *[F.col(f"j.{f.name}").alias(f.name) for f in schema.fields], F.col(f"j.{FD.CORRUPT}").alias(FD.CORRUPT),
    )


def land_archives(spark: SparkSession, archives: DataFrame, out: str) -> dict[str, str]:
    """Unpacks archives once into ``<out>/lines``, then lands typed song and log feed tables.

    Unreadable archives go to ``<out>/unreadable_archives``. Every landed row
    keeps its archive path and member name.
    """
    scan_path = f"{out}/scan"
    A.scan_archives(archives).write.mode("overwrite").parquet(scan_path)
    scan = spark.read.parquet(scan_path)
    lines = A.archive_lines(scan)
    write_table(A.unreadable_archives(scan), out, "unreadable_archives", [])
    write_table(_parse_archive_lines(lines, "song"), out, "song_feed", [])
    write_table(_parse_archive_lines(lines, "log"), out, "log_feed", [])
    return {"scan": scan_path, "song_feed": table_path(out, "song_feed"), "log_feed": table_path(out, "log_feed")}


def archive_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Per landed feed: rows landed, lines rejected as not JSON objects, archives contributing."""
    out = scratch_root(spark, "archive_feed_ingest")
    paths = land_archives(spark, load_input(spark, root, "feed_archives"), out)
    lines = A.archive_lines(spark.read.parquet(paths["scan"])).where(F.col("kind").isin("song", "log"))
    stats = lines.groupBy("kind").agg(
        F.count(F.when(~FD.is_json_object("line"), F.lit(1))).alias("rejected"),
        F.countDistinct("archive").alias("archives"),
    )
    landed = (
        spark.read.parquet(paths["song_feed"]).select(F.lit("song").alias("kind"))
        .unionByName(spark.read.parquet(paths["log_feed"]).select(F.lit("log").alias("kind")))
        .groupBy("kind").agg(F.count(F.lit(1)).alias("row_count"))
    )
    return stats.join(landed, "kind", "full").select(
        F.concat(F.col("kind"), F.lit("_feed")).alias("table_name"),
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
        F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
        F.coalesce("archives", F.lit(0)).cast("long").alias("archives"),
    )
