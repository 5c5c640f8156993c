"""Readers and writers: raw-line parsing, file trees, zip archives and table replacement."""

import io
import os
import zipfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from songlake.plans.feeds import corrupt_line_quarantine, infer_line_schema
from songlake.schemas import SONGS
from songlake.sources import archives as A
from songlake.sources.lake import read_table, write_table
from tests.compare import bag

RAW = "path string, line_no int, line string"


def test_schema_inference_merges_types(spark):
    lines = ['{"a": "7", "b": 1.5, "c": null, "d": {"y": 1}}', '{"a": 8, "b": 2, "d": {"x": [true]}, "e": []}', "{broken"]
    types = infer_line_schema(spark.createDataFrame([(x,) for x in lines], "line string"))
    assert types == {
        "_corrupt_record": "string", "a": "string", "b": "double", "c": "string",
        "d": "struct<x:array<boolean>,y:bigint>", "e": "array<string>",
    }


def test_schema_inference_keeps_case_empty_objects_and_long_integers(spark):
    lines = [
        '{"userId": 1, "userid": "a", "none": {}, "list": [{}], "long": 123456789012345678901234, "whole": 2.0}',
        '{"userId": 2, "a key": [1, "x"], "long": 5, "whole": 7, "mixed": 1}', '{"mixed": true}', '[{"inner": 1}]',
    ]
    types = infer_line_schema(spark.createDataFrame([(x,) for x in lines], "line string"))
    assert types == {
        "_corrupt_record": "string", "userId": "bigint", "userid": "string", "none": "struct<>", "list": "array<struct<>>",
        "long": "bigint", "whole": "double", "a key": "array<string>", "mixed": "string",
    }
    assert infer_line_schema(spark.createDataFrame([], "line string")) == {}


def test_a_line_with_a_repeated_key_keeps_its_keys_in_the_schema(spark):
    lines = ['{"a": "x", "a": 2, "b": true}', '{"c": 1.5}']
    assert infer_line_schema(spark.createDataFrame([(x,) for x in lines], "line string")) == {"a": "bigint", "b": "boolean", "c": "double"}


def test_quarantine_appends_deliveries_and_replaces_a_repeated_one(spark, workdir):
    # Made-up log lines: good, broken and without a time.
    lines = ['{"ts": 5, "page": "Home"}', "{broken", '{"page": "Home"}']
    raw = spark.createDataFrame([("log_data/2018-11-02-events.json", i, x) for i, x in enumerate(lines, 1)], RAW)
    raw.write.parquet(f"{workdir}/raw_files.parquet")
    for delivery in (1, 2, 2):
        found = corrupt_line_quarantine(spark, workdir, f"{workdir}/out", delivery)
    assert sorted((r.line_no, r.verdict) for r in found.collect()) == sorted(2 * [(1, "ok"), (2, "malformed"), (3, "missing_ts")])
    bad = spark.read.parquet(f"{workdir}/out/quarantine").where("batch_id = 2").select("line").collect()
    assert {r.line for r in bad} == set(lines[1:])
    assert [r.ts for r in spark.read.parquet(f"{workdir}/out/events").collect()] == [5, 5]


def _zip(members: dict) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in members.items():
            z.writestr(name, text)
    return buf.getvalue()


def test_zip_members_lines_and_unreadable_archives(spark):
    # Made-up archive members; the second archive is the first cut in half.
    good = _zip({
        "song_data/A/B/C/TR1.json": '{"a": 1}\n\n{"a": 2}\r\n',
        "log_data/2018-11-01-events-00.json": '{"ts": 1}',
        "song_data/README.txt": "read me",
        "__MACOSX/song_data/._TR1.json": "junk",
    })
    broken = good[: len(good) // 2]
    df = spark.createDataFrame([("a.zip", bytearray(good)), ("b.zip", bytearray(broken))], "path string, content binary")
    scan = A.scan_archives(df)
    lines = sorted((r.member, r.line_no, r.line, r.kind) for r in A.archive_lines(scan).collect())
    assert lines == [
        ("log_data/2018-11-01-events-00.json", 1, '{"ts": 1}', "log"),
        ("song_data/A/B/C/TR1.json", 1, '{"a": 1}', "song"),
        ("song_data/A/B/C/TR1.json", 3, '{"a": 2}', "song"),
    ]
    assert [r.archive for r in A.unreadable_archives(scan).collect()] == ["b.zip"]


def test_partition_values_keep_declared_types(spark, workdir):
    rows = [("S1", "T", "007", 0, 1.0), ("S2", "T", "", 2000, 2.0), ("S3", "T", None, 2000, 3.0)]
    df = spark.createDataFrame(rows, SONGS)
    write_table(df, workdir, "songs")
    got = sorted((r.song_id, r.artist_id, r.year) for r in read_table(spark, workdir, "songs").collect())
    assert got == [("S1", "007", 0), ("S2", None, 2000), ("S3", None, 2000)]
    write_table(df.where(F.lit(False)), workdir, "songs")
    assert read_table(spark, workdir, "songs").count() == 0


def test_many_folders_are_written_and_read_without_partition_discovery(spark, workdir):
    ids = ["A+ B%2F/ü:=", "é", "..", "a\nb", "x'\"#*?{[]}^\\", "%", "007"]  # made up to need escaping
    rows = [(f"S{i}", "T", a, y, 1.5) for i, a in enumerate(ids) for y in (None, 0, 1999)] + [("S0", "U", ids[0], 0, 2.5)]
    df = spark.createDataFrame(rows, SONGS)
    write_table(df, workdir, "songs")
    names = SONGS.fieldNames()
    stored = read_table(spark, workdir, "songs")
    assert bag(stored.select(*names).collect()) == bag(df.collect())
    assert bag(spark.read.schema(SONGS).parquet(f"{workdir}/songs").select(*names).collect()) == bag(df.collect())
    assert len(list(Path(workdir, "songs").glob("year=*/artist_id=*/*.parquet"))) == 3 * len(ids)
    write_table(df.where("title = 'U'"), workdir, "songs", replace="partitions")
    assert read_table(spark, workdir, "songs").where("year = 0 AND duration = 2.5").count() == 1
    assert read_table(spark, workdir, "songs").count() == len(rows) - 1


def test_whole_table_and_partition_replacement(spark, workdir):
    schema = "start_time string, hour int, day int, week int, month int, year int, weekday int"
    three = [("a", 0, 1, 1, 1, 2019, 1), ("b", 0, 1, 1, 2, 2019, 1), ("c", 0, 1, 1, 3, 2019, 1)]
    one = [("z", 0, 1, 1, 2, 2019, 1)]
    write_table(spark.createDataFrame(three, schema), workdir, "time")
    write_table(spark.createDataFrame(one, schema), workdir, "time", replace="partitions")
    assert sorted(r.start_time for r in read_table(spark, workdir, "time").collect()) == ["a", "c", "z"]
    write_table(spark.createDataFrame(one, schema), workdir, "time")
    assert [r.start_time for r in read_table(spark, workdir, "time").collect()] == ["z"]


def test_only_wanted_columns_of_many_folders_are_read(spark, workdir):
    rows = [("S1", "T", "A1", 1.0, 1999), ("S2", None, "A2", 2.0, 0), ("S3", "U", "A2", 3.0, 0)]
    write_table(spark.createDataFrame(rows, "song_id string, title string, artist_id string, duration double, year int"), workdir, "songs")
    wanted = read_table(spark, workdir, "songs", columns=["artist_id", "song_id"])
    assert wanted.columns == ["artist_id", "song_id"]
    assert sorted(map(tuple, wanted.collect())) == [("A1", "S1"), ("A2", "S2"), ("A2", "S3")]
    assert sorted(r[0] for r in read_table(spark, workdir, "songs", columns=["artist_id"]).collect()) == ["A1", "A2", "A2"]
