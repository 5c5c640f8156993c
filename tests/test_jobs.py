"""Stored tables: reruns replace, reloads and upserts leave untouched files as they were."""

import os

from pyspark.sql import functions as F

from songlake.operators import dimensions as D
from songlake.schemas import TABLES
from songlake.sources.lake import add_files, held_setting, read_table, table_path, write_table
from tests.compare import bag
from tests.conftest import data_dir


def _root():
    return str(data_dir() / "sf0.001")


def _files(path):
    out = {}
    for base, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(base, n)
                with open(p, "rb") as fh:
                    out[os.path.relpath(p, path)] = fh.read()
    return out


def _busy_second(spark):
    """A made-up log of 60 plays in one second of a title that 50 songs share."""
    log = spark.range(60).selectExpr(
        "1543622400000L + id AS ts", "'7' AS userId", "id AS sessionId", "id AS itemInSession", "'NextSong' AS page", "'free' AS level",
        "concat('T', id % 1) AS song", "'A' AS artist", "1.5D AS length", "'Here, XX' AS location", "'agent' AS userAgent",
    )
    songs = spark.range(50).selectExpr("concat('S', id) AS song_id", "concat('T', id % 1) AS title", "concat('A', id) AS artist_id", "0L AS year", "1.5D AS duration")
    return log, songs


def test_songplays_counts_a_second_before_matching_titles(spark, capsys):
    log, songs = _busy_second(spark)
    fact = D.build_songplays(log, songs)
    fact.explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join [" in line]
    assert "[song#" in joins[0] and "[sec#" in joins[1]  # the outermost join is the one that multiplies the plays
    assert fact.count() == 60 * 60 * 50


def test_stored_songplays_take_little_more_room_than_their_plays(spark, workdir):
    write_table(D.build_songplays(*_busy_second(spark)), workdir, "songplays")
    stored = read_table(spark, workdir, "songplays")
    assert stored.count() == stored.select("songplay_id").distinct().count() == 60 * 60 * 50
    assert sum(os.path.getsize(f.removeprefix("file://")) for f in stored.inputFiles()) < 150_000


def test_tasks_share_the_folders_of_stored_songs(spark, workdir):
    ids = ["", "007", "a/b=c%2F", "é ü+", *map(str, range(60))]
    rows = [(f"S{i}", None if i == 3 else f"title {i}", a, 2000 + i % 2, float(i)) for i, a in enumerate(ids)]
    write_table(spark.createDataFrame(rows, TABLES["songs"][0].fieldNames()), workdir, "songs")
    with held_setting(spark, "spark.sql.files.openCostInBytes", "128m"):  # no two files in one split of a plain scan
        stored = read_table(spark, workdir, "songs")
        assert stored.rdd.getNumPartitions() <= 4 * spark.sparkContext.defaultParallelism
    assert stored.schema["year"].dataType.simpleString() == "bigint"
    assert bag(stored.select(*TABLES["songs"][0].fieldNames()).collect()) == bag([(*r[:2], r[2] or None, *r[3:]) for r in rows])


def test_added_files_leave_stored_songs_as_they_are(spark, workdir):
    names = TABLES["songs"][0].fieldNames()
    write_table(spark.createDataFrame([("S1", "one", "A", 2000, 1.0), ("S2", "two", "B", 2001, 2.0)], names), workdir, "songs")
    before = _files(table_path(workdir, "songs"))
    more = spark.createDataFrame([("S3", "three", "A", 2000, 3.0), ("S4", "four", "C", 2001, 4.0)], names)
    for _ in range(2):
        add_files(more, workdir, "songs", "delivery-1")
    after = _files(table_path(workdir, "songs"))
    assert len(after) == len(before) + 2 and before.items() <= after.items()
    assert sorted(r.song_id for r in read_table(spark, workdir, "songs").collect()) == ["S1", "S2", "S3", "S4"]


def test_plays_of_a_popular_title_are_not_sorted(spark, capsys):
    log, records = (spark.read.parquet(str(data_dir() / "sf0.001" / f"{name}.parquet")) for name in ("log_events", "song_records"))
    with held_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        D.build_songplays(log, D.build_songs(records)).explain()
        D.build_songplays_strict(log, records).explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
