"""Hand-made files, archives and plays: readers, the refresh built on them, and recommendations."""

import io
import json
import os
import zipfile

import pytest
from pyspark.sql import functions as F
from songlake.plans import feeds as feed_jobs

SONG = {"num_songs": 1, "artist_id": "AR1", "artist_latitude": None, "artist_longitude": None, "artist_location": "", "artist_name": "A",
        "song_id": "SO1", "title": "One", "duration": 100.5, "year": 1999}
PLAY = {"ts": 1541121934796, "userId": "5", "sessionId": 1, "itemInSession": 0, "page": "NextSong", "auth": "Logged In", "level": "free",
        "song": "One", "artist": "A", "length": 100.5, "firstName": "F", "lastName": "L", "gender": "F", "location": "X, Y",
        "userAgent": "u", "registration": 1.5e12, "method": "PUT", "status": 200}
NESTED, FLAT = "log_data/2018/11/2018-11-02-events-00.json", "log_data/2018-11-03-events-00.json"


def put(root, path, *objects):
    os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
    with open(f"{root}/{path}", "w") as f:
        f.write("\n".join(map(json.dumps, objects)))


def test_archives_that_cannot_be_read_are_reported(spark, workdir):
    made = io.BytesIO()
    with zipfile.ZipFile(made, "w") as z:
        z.writestr(NESTED, json.dumps(PLAY))
    whole = made.getvalue()
    rows = [("a.zip", whole), ("b.zip", whole[: len(whole) // 2])]
    archives = spark.createDataFrame(rows, "path string, content binary")
    archives.selectExpr("path", "now() modificationTime", "length(content) length", "content").write.parquet(f"{workdir}/feed_archives.parquet")
    lines = feed_jobs.zipped_feed_scan(spark, workdir, workdir + "/out")
    assert [r.archive for r in lines.collect()] == ["a.zip"]
    assert [r.archive for r in spark.read.parquet(f"{workdir}/out/unreadable_archives").collect()] == ["b.zip"]
